"""Places in one order over all rows, without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.session import stage_table


def with_places(df: DataFrame, *order: Column, partitions: int | None = None) -> DataFrame:
    """``df`` with a gapless ``place`` from 1 by ``order``, which must tell all rows apart.

    Rows are dealt to ranges that follow each other; a row's place is its place in its range after the
    number of rows in all ranges before. Only the ranges' sizes come together.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order)
    dealt = stage_table(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(starts, "_range").withColumn(
        "place", F.col("_start") + inside).drop("_range", "_start")
