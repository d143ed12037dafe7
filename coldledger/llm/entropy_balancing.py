"""Resample sources to target word shares using entropy balancing.

Among the sampling rates (expected copies) that meet each source's target, those with the lowest
relative entropy to a uniform rate of 1 are ``min(max_copies, exp(tilt * size))``, with one
exponential tilting parameter per source. The tilts minimise a convex dual whose gradient is the
expected word count minus the target. The Hessian is diagonal, so each Newton step needs two sums
per source. These run over a histogram by source and size, which is small even for large sources.

Uses only built-in expressions and collects nothing to the driver. See Hainmueller, "Entropy
balancing for causal effects", 2012, and for the rounding Rosén, "On sampling with probability
proportional to size", 1997.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coldledger.functions.arithmetic import sum_columns
from coldledger.llm.columns import pack_row, unpack_row, word_count
from coldledger.llm.workspace import Workspace, temporary_workspace

_STEPS_PER_JOB = 8
_MAX_JOBS = 16
_TOLERANCE = 1e-6
_NUM_PRIORITIES = 1 << 16
_BAND_BITS = 9


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``budget`` times the total words, up to ``max_copies`` per document.

    Entropy is measured per document, so the rates of long documents deviate most from 1. With
    ``tilt_by_size`` disabled it is measured per word, which gives a uniform rate within a source.
    """

    budget: float = 1.0
    max_copies: int = 2
    tilt_by_size: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "The budget can't be negative, and one copy must be allowed"
            )

    @property
    def feature(self) -> Column:
        """The feature multiplied by the tilt: the document size, or a constant 1."""
        return col("size") if self.tilt_by_size else lit(1)

    @property
    def rate(self) -> Column:
        """A document's expected number of copies, given its size and its source's tilt."""
        capped_rate = least(
            exp(col("tilt") * self.feature), lit(float(self.max_copies))
        )
        return when(col("size") > 0, capped_rate).otherwise(0.0)


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Column:
    """Look up each source's weight by name, defaulting to ``others``."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(others))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_index % len(weights)]


def assign_copies(
    docs: DataFrame,
    weight: Column,
    config: MixtureConfig = MixtureConfig(),
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add size, source_size, target, rate and copies columns to ``docs``.

    ``weight`` is an expression over source and source_size, such as ``weights_by_source``. The
    budget is allocated to sources by weight. A source that would exceed ``max_copies`` is capped
    and its excess is redistributed. ``size`` defaults to the word count of the full text.

    Rates are rounded up in a random order that favours large fractional parts until the total is
    closest to the target; the rest are rounded down. The error per source is up to half a document,
    or about 0.002% for a large source. Results are deterministic regardless of partitioning.

    Null or empty texts and null or negative sizes get size 0 and no copies. A null source is
    treated as its own source, and a null or negative weight as 0. Duplicate rows are all counted,
    and rows with the same id (including null), source and size are rounded the same way. Empty
    input gives empty output. The new columns overwrite existing columns of the same name.
    """
    assigned = _compute_copies(docs, weight, config, size, id_col, source_col)
    output_cols = ("size", "source_size", "target", "rate", "copies")
    return unpack_row(assigned, **{name: col(name) for name in output_cols})


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixtureConfig = MixtureConfig(),
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``assign_copies``."""
    assigned = _compute_copies(docs, weight, config, size, id_col, source_col)
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_row(assigned.select("row", copies))


def _compute_copies(
    docs: DataFrame,
    weight: Column,
    config: MixtureConfig,
    size: Column | None,
    id_col: str,
    source_col: str,
) -> DataFrame:
    packed = pack_row(
        docs,
        group=struct(col(source_col).alias("source")),
        size=greatest(
            word_count("text") if size is None else size.cast("long"), lit(0)
        ),
        ticket=xxhash64(lit(config.seed), id_col, source_col),
    )
    with temporary_workspace(docs, "balancing") as work:
        doc_sizes = work.store(packed.drop("row"))
        histogram = work.store(
            doc_sizes.groupBy("group", "size").agg(F.sum("size").alias("words"))
        )
        targets = work.store(_compute_source_targets(histogram, weight, config))
        tilts = work.store(_solve_tilts(histogram.join(targets, "group"), config, work))
        cutoffs = _compute_rounding_cutoffs(
            doc_sizes.join(tilts, "group"), config, work
        )
        sampling_plan = work.keep(tilts.join(cutoffs, "group", "left"), "mixture")
    should_round_up = coalesce(_rounding_priority() <= col("cut"), lit(False))
    with_rates = packed.join(sampling_plan, "group").withColumn("rate", config.rate)
    return with_rates.withColumn("copies", floor("rate") + should_round_up.cast("long"))


def _compute_source_targets(
    histogram: DataFrame, weight: Column, config: MixtureConfig
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Sources saturate in order of capacity per unit weight. Assuming all sources before a given one
    are saturated yields a candidate level (words per unit weight) for the rest. The maximum
    candidate is the correct level.
    """
    sources = histogram.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = sources.select("*", "group.source").withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "room": col("source_size") * float(config.max_copies),
        }
    )
    fill_order = Window.orderBy(try_divide("room", "weight").asc_nulls_last(), "group")
    running_window = fill_order.rowsBetween(Window.unboundedPreceding, 0)
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(running_window) - col(col_name)

    remaining_words = config.budget * F.sum("source_size").over(
        full_window
    ) - sum_preceding("room")
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    level = when(
        col("weight") > 0, try_divide(remaining_words, remaining_weight)
    ).otherwise(0.0)
    target = least("room", col("weight") * F.max("level").over(full_window))
    return sources.withColumn("level", level).select(
        "group", "source_size", target.alias("target")
    )


def _solve_tilts(
    histogram: DataFrame, config: MixtureConfig, work: Workspace
) -> DataFrame:
    """Solve for each source's tilt. Newton steps between checkpoints share one shuffle."""
    max_tilt = math.log(config.max_copies) + 1
    target_rate = try_divide("target", "source_size")
    initial_tilt = (
        when(col("target") <= 0, -math.inf)
        .when(target_rate >= config.max_copies, max_tilt)
        .otherwise(0.0)
    )
    state = histogram.withColumns(
        {
            "tilt": initial_tilt,
            "low": least(ln(target_rate), lit(0)) - 1,
            "high": lit(max_tilt),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            state = _newton_step(state, config)
        state = work.store(state)
        if state.filter("NOT settled").isEmpty():
            output_cols = ("source_size", "target", "tilt")
            return state.groupBy("group").agg(
                *(F.max(name).alias(name) for name in output_cols)
            )
    raise RuntimeError("The tilts of the mixture did not converge")


def _newton_step(state: DataFrame, config: MixtureConfig) -> DataFrame:
    """Take one Newton step per source, falling back to bisection if it would leave the bracket."""
    source_window = Window.partitionBy("group")
    tilt, gradient = col("tilt"), col("gradient")
    expected_words = col("words") * config.rate
    derivative = when(
        (expected_words > 0) & (config.rate < config.max_copies),
        expected_words * config.feature,
    )
    with_derivatives = state.withColumns(
        {
            "gradient": F.sum(expected_words).over(source_window) - col("target"),
            "hessian": F.sum(derivative).over(source_window),
        }
    )
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "hessian")
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    return with_derivatives.withColumns(
        {
            "tilt": when(converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
            "settled": converged,
        }
    )


def _compute_rounding_cutoffs(
    with_tilts: DataFrame, config: MixtureConfig, work: Workspace
) -> DataFrame:
    """Find the round-up priority cutoff that brings each source closest to its target.

    Cumulative word counts are computed across bands and then within each band, so no window
    partition holds an entire source.
    """
    with_rates = with_tilts.withColumn("rate", config.rate).filter(
        _fractional_rate() > 0
    )
    priority_totals = with_rates.groupBy(
        "group", _rounding_priority().alias("priority")
    ).agg(
        F.sum("size").alias("words"),
        F.sum((col("size") * _fractional_rate()).cast("decimal(28,6)")).alias("owed"),
    )
    priority_totals = work.store(
        priority_totals.withColumn("band", shiftright("priority", _BAND_BITS))
    )

    source_window = Window.partitionBy("group")
    preceding_words = F.sum("words").over(source_window.orderBy("band")) - col("words")
    bands = priority_totals.groupBy("group", "band").agg(*sum_columns("words", "owed"))
    bands = bands.select(
        "group",
        "band",
        (F.sum("owed").over(source_window) - preceding_words).alias("left"),
    )

    band_window = Window.partitionBy("group", "band").orderBy("priority")
    reduces_error = F.sum("words").over(band_window) - col("words") / 2 <= col("left")
    eligible = (
        priority_totals.join(bands, ["group", "band"])
        .withColumn("helps", reduces_error)
        .filter("helps")
    )
    return eligible.groupBy("group").agg(F.max("priority").alias("cut"))


def _rounding_priority() -> Column:
    """Return a pseudorandom priority; lower values are rounded up first.

    The probability of falling in the lower half of the range equals the rate's fractional part.
    """
    uniform = (shiftrightunsigned(xxhash64("ticket", "size"), 12) + 0.5) / 2.0**52
    down_weight = uniform * (1 - _fractional_rate())
    up_weight = (1 - uniform) * _fractional_rate()
    return when(
        _fractional_rate() > 0,
        floor(_NUM_PRIORITIES * down_weight / (down_weight + up_weight)),
    )


def _fractional_rate() -> Column:
    return col("rate") - floor("rate")
