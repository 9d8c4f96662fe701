"""A day's run against the statistics API: which panels answered in full, and what they said.

A run asks for every series of a panel, and starts over if one fails. Only a panel's last attempt
counts. One missing or invalid answer in it fails that panel and no other. Bodies are parsed where they
lie; only records and reasons are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY, SeriesCatalog
from panelflow.sources.payloads import checked_records

NO_RESPONSE = "no_response"


def last_attempts(responses: DataFrame) -> DataFrame:
    """``(panel_id, attempt)``: the greatest attempt of every panel with responses."""
    return responses.where(F.col(PANEL_KEY).isNotNull()).groupBy(PANEL_KEY).agg(
        F.max("attempt").alias("attempt"))


def run_records(responses: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Records of the catalog's series in each panel's last attempt, parsed once.

    ``(panel_id, code, fecha, valor, reason)``: one row per record of a valid response, whose
    ``reason`` is null, and one per invalid response with the first rule it breaks. ``responses`` has
    the columns of landed payloads, with ``response_id`` as its id, and ``attempt``.
    """
    known = responses.where(catalog.knows(F.col("code"))).select(
        F.col("response_id").alias("payload_id"), PANEL_KEY, "code", "attempt", "http_status", "body")
    return checked_records(known).join(last_attempts(responses), [PANEL_KEY, "attempt"]).select(
        PANEL_KEY, "code", "fecha", "valor", "reason")


def failed_series(records: DataFrame, panels: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """``(panel_id, series, reason)`` of every missing or invalid response.

    ``records`` are those of ``run_records`` and ``panels`` the ids of all panels that ran.
    """
    outcome = records.select(PANEL_KEY, "code", "reason").distinct()
    answered = outcome.groupBy(PANEL_KEY).agg(F.collect_set("code").alias("codes"))
    every = F.array(*[F.lit(code) for code in catalog.codes])
    missing = panels.select(PANEL_KEY).join(answered, PANEL_KEY, "left").select(
        PANEL_KEY, F.explode(F.array_except(every, F.coalesce("codes", F.array().cast(
            "array<string>")))).alias("code"), F.lit(NO_RESPONSE).alias("reason"))
    return outcome.where(F.col("reason").isNotNull()).unionByName(missing).select(
        PANEL_KEY, catalog.name_of(catalog.position_of(F.col("code"))).alias("series"), "reason")


def history_changes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored values that the provider's whole history no longer holds.

    ``records`` holds ``(panel_id, fecha, position, valor)`` of panels whose run succeeded, and
    ``stored`` the same of the target, of those panels only. A value is ``revised`` where the history
    has others on that date, of which ``current_valor`` is the greatest, else ``withdrawn``.
    """
    cell = [PANEL_KEY, "fecha", "position"]
    facts = records.distinct()
    current = facts.groupBy(*cell).agg(F.max("valor").alias("current_valor"))
    return (stored.distinct().join(facts, [*cell, "valor"], "left_anti").join(current, cell, "left")
            .withColumn("change", F.when(F.col("current_valor").isNull(), "withdrawn").otherwise(
                "revised")))
