"""Sales lines with negative values, which are flagged by validation but included in all totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, trunc, when

from coldledger.feeds import POS
from coldledger.functions.arithmetic import percentage
from coldledger.models import sales


def summarise_negative_lines(lines: DataFrame) -> DataFrame:
    """Summarise returns and unexplained negatives for each outlet and month with flagged lines.

    A return has a negative quantity and a price that is not negative. Any other negative value is
    unexplained, including a negative quantity and price that multiply to a positive sale.
    """
    review_columns = [field.name for field in POS.fields if field.review_negative]
    is_flagged = least(*review_columns) < 0
    is_return = expr("(quantity < 0) IS TRUE AND (unit_price < 0) IS NOT TRUE")
    gross = col("gross_sales_inr")
    return (
        lines.groupBy("outlet_code", trunc("business_date", "month").alias("month"))
        .agg(
            *sales.get_measure_columns("sales_lines", "gross_sales_inr"),
            count_if(is_return).alias("return_lines"),
            F.sum(when(is_return, gross)).alias("returned_gross_inr"),
            count_if(is_flagged & ~is_return).alias("unexplained_lines"),
            F.sum(when(is_flagged & ~is_return, gross)).alias("unexplained_gross_inr"),
        )
        .filter("return_lines + unexplained_lines > 0")
        .withColumn("return_line_pct", percentage("return_lines", "sales_lines"))
    )
