"""An advisory model that predicts whether a van's next reading starts a temperature excursion."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, when

from coldledger.analysis.temperatures import MAX_READING_GAP, points
from coldledger.models.cold_chain import BAND_HIGH_C
from coldledger.operators.sequences import with_lag_lead, is_within_gap

# Knots of the piecewise linear temperature basis. Sensor outliers are clamped to the outer knots.
_KNOTS_C = (0, 4, 6, 7, 8, 14)
# L2 regularisation strength, divided by the sample size so that it mainly affects short histories.
_PRIOR_STRENGTH = 40


def build_training_examples(readings: DataFrame) -> DataFrame:
    """Label readings at or below the upper limit by whether the next reading is an excursion.

    The next reading must fall within ``MAX_READING_GAP``. Features use only the current and
    previous readings.
    """
    timeline = with_lag_lead(
        points(readings.dropna(subset="temperature_c"), "door_open_flag"),
        "device_id",
        "corrected_ts",
        previous=["corrected_ts", "temperature_c"],
        following=["corrected_ts", "temperature_c"],
    )
    next_within_gap = is_within_gap(
        MAX_READING_GAP, col("corrected_ts"), col("next_corrected_ts")
    )
    return timeline.filter(
        (col("temperature_c") <= BAND_HIGH_C) & next_within_gap
    ).select(
        "device_id",
        "corrected_ts",
        "temperature_c",
        (col("next_temperature_c") > BAND_HIGH_C).alias("next_is_excursion"),
        "next_corrected_ts",
        array(*_build_features()).alias("features"),
    )


def train(examples: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Fit and save a logistic regression on examples whose label was observed before ``cutoff``.

    One pseudo-observation of weight 0.5 per class acts as a prior, so that training still gives a
    usable model when the data has no excursions or is empty.
    """
    training_df = examples.filter(col("next_corrected_ts") < cutoff).selectExpr(
        "features", "double(next_is_excursion) AS label", "1D AS weight"
    )
    prior_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_build_features())}) AS features",
        "double(id) AS label",
        "0.5D AS weight",
    )
    reg_param = _PRIOR_STRENGTH / (training_df.count() + 1)
    estimator = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4)
    estimator.fit(_vectorize_features(training_df.unionByName(prior_df))).save(
        model_dir
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk``, the saved model's probability that the next reading is an excursion."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _vectorize_features(examples)
    )
    output_columns = [name for name in examples.columns if name != "features"]
    return predictions.select(
        *output_columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def _build_features() -> list[Column]:
    temperature = col("temperature_c")
    previous_within_gap = is_within_gap(
        MAX_READING_GAP, col("previous_corrected_ts"), col("corrected_ts")
    )
    previous_temperature = when(
        previous_within_gap, col("previous_temperature_c")
    ).otherwise(temperature)
    return [
        sum(_piecewise_linear_basis(temperature)),
        *_piecewise_linear_basis(temperature),
        *_piecewise_linear_basis(previous_temperature),
        previous_within_gap.eqNullSafe(True).cast("double"),
        col("door_open_flag").eqNullSafe(1).cast("double"),
    ]


def _piecewise_linear_basis(temperature: Column) -> list[Column]:
    """Return the temperature's offset into each knot interval, clamped to that interval."""
    return [
        greatest(least(temperature, lit(high)) - low, lit(0))
        for low, high in pairwise(_KNOTS_C)
    ]


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
