"""What landed when: the versions of every published value, and landings that add nothing.

Both follow each value (panel, series and date) through its landings in order of arrival. One sort per
value serves all steps, and Spark streams through it, so a value that lands very often needs no more
memory than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.operators.align import valid_value
from panelflow.operators.quality import valid_observations


def _changes(cell: list[str]) -> Column:
    """Whether a landing's value differs from that of the one before it, or it is the first."""
    before = F.lag(VALUE_COL).over(Window.partitionBy(*cell).orderBy("fetched_at", "obs_id"))
    return before.isNull() | (before != F.col(VALUE_COL))


def value_vintages(obs: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """The versions of every value, each current from ``known_from`` until ``known_to``.

    Equal values in a row are one version; a value that returns later starts a new one. ``landings``
    counts a version's observations.
    """
    cell = [PANEL_KEY, "series", DATE_COL]
    rows = valid_observations(obs, catalog).withColumn("series", catalog.name_of(
        catalog.position_of(F.col("code"))))
    so_far = Window.partitionBy(*cell).orderBy("fetched_at", "obs_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    versions = (rows.withColumn("new", _changes(cell).cast("bigint"))
                .withColumn("version", F.sum("new").over(so_far)).groupBy(*cell, "version").agg(
                    F.min(VALUE_COL).alias(VALUE_COL), F.min("fetched_at").alias("known_from"),
                    F.count(F.lit(1)).alias("landings")))
    following = Window.partitionBy(*cell).orderBy("version")
    return versions.select(*cell, "version", VALUE_COL, "known_from",
                           F.lead("known_from").over(following).alias("known_to"), "landings")


def informative_observations(obs: DataFrame) -> DataFrame:
    """``obs`` without landings that only repeat the value known before.

    Rows without a date or a value all stay, and so do values that return after another one: every
    panel as of any time stays the same.
    """
    has_value = F.col(DATE_COL).isNotNull() & valid_value(F.col(VALUE_COL))
    kept = obs.where(has_value).withColumn("_new", _changes([PANEL_KEY, "code", DATE_COL])).where(
        "_new").drop("_new")
    return kept.unionByName(obs.where(~has_value))
