"""Read-only diagnostic jobs over a dataset folder (``<base>/<table>.parquet``).

Each job reads the landed tables it needs and returns a DataFrame; none of them writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.catalog import load_catalog
from panelflow.operators import payload_checks, quality, runs, target_checks
from panelflow.operators.checks import target_schema_check
from panelflow.sources.payloads import payload_records as _payload_records
from panelflow.sources.payloads import payload_quarantine as _payload_quarantine
from panelflow.tables import read_table


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "observations")


def observation_series_labels(spark: SparkSession, base: str) -> DataFrame:
    """Landed observations with their catalog position and column name."""
    return quality.observation_series_labels(_obs(spark, base), load_catalog(spark, base))


def observation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Landed observations that cannot enter a panel, with the first rule each breaks."""
    return quality.observation_quarantine(_obs(spark, base), load_catalog(spark, base))


def observation_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per landed code: volume, gaps, NaN, repeated landings and catalog membership."""
    return quality.observation_quality_profile(_obs(spark, base), load_catalog(spark, base))


def unknown_series_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes arriving in observations or payloads that the catalog does not know."""
    catalog = load_catalog(spark, base)
    return quality.unknown_codes(_obs(spark, base), catalog, "observations").unionByName(
        quality.unknown_codes(read_table(spark, base, "api_payloads"), catalog, "api_payloads"))


def conflicting_values(spark: SparkSession, base: str) -> DataFrame:
    """Series dates holding more than one distinct value."""
    return quality.conflicting_values(_obs(spark, base), load_catalog(spark, base))


def panel_row_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    """Complete dates that conflicting values multiply into several panel rows."""
    return quality.panel_row_multiplicity(_obs(spark, base), load_catalog(spark, base))


def lagging_series_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Series that alone keep a panel's dates incomplete."""
    return quality.lagging_series_blockers(_obs(spark, base), load_catalog(spark, base))


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per panel and series: first and last dates with a value, dates and values."""
    return quality.series_coverage(_obs(spark, base), load_catalog(spark, base))


def complete_date_share(spark: SparkSession, base: str) -> DataFrame:
    """Per panel: the share of observed dates that are complete."""
    return quality.complete_date_share(_obs(spark, base), load_catalog(spark, base))


def never_delivered_series(spark: SparkSession, base: str) -> DataFrame:
    """Per registered panel, catalog series that never received a valid value."""
    return quality.never_delivered_series(_obs(spark, base), load_catalog(spark, base),
                                          read_table(spark, base, "panels"))


def publication_lag(spark: SparkSession, base: str) -> DataFrame:
    """How long after its date each series' value first arrives, per panel."""
    return quality.publication_lag(_obs(spark, base), load_catalog(spark, base))


def approx_distinct_dates(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct valid dates per panel and series."""
    return quality.approx_distinct_dates(_obs(spark, base), load_catalog(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated quartiles of each series' values across panels and dates."""
    return quality.approx_value_quantiles(_obs(spark, base), load_catalog(spark, base))


def approx_complete_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each panel's number of complete dates, without building panel rows."""
    return quality.approx_complete_dates(_obs(spark, base), load_catalog(spark, base))


def target_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Target rows stored more than once."""
    return target_checks.target_duplicate_rows(read_table(spark, base, "panel_target"))


def target_date_gaps(spark: SparkSession, base: str, max_step: int = 4) -> DataFrame:
    """Runs of missing dates longer than ``max_step`` days in each stored history."""
    return target_checks.target_date_gaps(read_table(spark, base, "panel_target"), max_step)


def target_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing and NaN cells per target column."""
    return target_checks.target_null_profile(read_table(spark, base, "panel_target"))


def target_schema_validation(spark: SparkSession, base: str) -> DataFrame:
    """Whether the target has every panel column, in catalog order, with its type."""
    return target_schema_check(spark, read_table(spark, base, "panel_target"),
                               load_catalog(spark, base))


def spanish_date_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each stored date with its parts and Spanish label."""
    return target_checks.spanish_date_labels(read_table(spark, base, "panel_target"))


def skipped_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Revised values at or before the mark that loads will never bring in."""
    return target_checks.skipped_revisions(_obs(spark, base), load_catalog(spark, base),
                                           read_table(spark, base, "panel_target"))


def unloaded_dates_behind_mark(spark: SparkSession, base: str) -> DataFrame:
    """Complete dates at or before the mark missing from the target."""
    return target_checks.unloaded_dates_behind_mark(
        _obs(spark, base), load_catalog(spark, base), read_table(spark, base, "panel_target"))


def target_vs_panel_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored dates up to the mark classified against the rebuilt panel."""
    return target_checks.target_vs_panel_reconciliation(
        _obs(spark, base), load_catalog(spark, base), read_table(spark, base, "panels"),
        read_table(spark, base, "panel_target"))


def panel_freshness(spark: SparkSession, base: str) -> DataFrame:
    """How far each panel's target lags its newest complete and observed dates."""
    return target_checks.panel_freshness(
        _obs(spark, base), load_catalog(spark, base), read_table(spark, base, "panels"),
        read_table(spark, base, "panel_target"))


def stopped_runs(spark: SparkSession, base: str) -> DataFrame:
    """Panels whose latest run stopped or failed, with the current mark."""
    return runs.stopped_runs(read_table(spark, base, "load_log"),
                             read_table(spark, base, "panel_target"))


def run_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each panel's load history by outcome."""
    return runs.run_history_summary(read_table(spark, base, "load_log"))


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid landed payloads with the first rule each breaks."""
    return _payload_quarantine(read_table(spark, base, "api_payloads"))


def payload_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per record of every valid payload."""
    return _payload_records(read_table(spark, base, "api_payloads"))


def payload_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected payloads per code and reason."""
    return payload_checks.payload_error_summary(read_table(spark, base, "api_payloads"))


def duplicate_payload_landings(spark: SparkSession, base: str) -> DataFrame:
    """Payloads landed more than once."""
    return payload_checks.duplicate_payload_landings(read_table(spark, base, "api_payloads"))


def payload_field_name_drift(spark: SparkSession, base: str) -> DataFrame:
    """Field names each series' payloads use for date and value."""
    return payload_checks.payload_field_name_drift(read_table(spark, base, "api_payloads"))


def payload_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each valid payload's date window, records and null counts."""
    return payload_checks.payload_window_stats(read_table(spark, base, "api_payloads"))


def payload_observation_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Payload records disagreeing with every landed observation of their cell."""
    return payload_checks.payload_observation_mismatch(
        read_table(spark, base, "api_payloads"), _obs(spark, base), load_catalog(spark, base))
