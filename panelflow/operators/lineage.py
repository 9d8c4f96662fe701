"""From stored values back to the raw responses that delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.operators.align import valid_value
from panelflow.operators.target_checks import stored_values
from panelflow.sources.payloads import parse_payloads, records_of


def stored_value_sources(target: DataFrame, payloads: DataFrame,
                         catalog: SeriesCatalog) -> DataFrame:
    """Every distinct stored value with the number of payloads that hold it and the first of them.

    Bodies are parsed where they lie. What is shuffled is one narrow row per fact and payload, with
    repeated landings and dates folded before.
    """
    cell = [PANEL_KEY, DATE_COL, "position", VALUE_COL]
    good = parse_payloads(payloads.where(catalog.knows(F.col("code")))).where(F.col("_rule") == 0)
    facts = records_of(good, extra=("fetched_at",)).where(
        F.col(DATE_COL).isNotNull() & valid_value(F.col(VALUE_COL))).withColumn(
            "position", catalog.position_of(F.col("code")))
    # Plain orderings at each step keep these hash aggregations.
    per_time = facts.select(*cell, "payload_id", "fetched_at").distinct().groupBy(
        *cell, "fetched_at").agg(F.count(F.lit(1)).alias("n"), F.min("payload_id").alias("first"))
    sources = per_time.groupBy(*cell).agg(
        F.sum("n").alias("payloads"), F.min_by("first", "fetched_at").alias("first_payload_id"),
        F.min("fetched_at").alias("first_fetched"))
    return stored_values(target, catalog).distinct().join(sources, cell, "left").select(
        PANEL_KEY, DATE_COL, catalog.name_of(F.col("position")).alias("series"), VALUE_COL,
        F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"), "first_payload_id",
        "first_fetched")
