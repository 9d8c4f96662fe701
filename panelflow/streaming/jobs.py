"""Streaming jobs over a dataset folder; each consumes what has arrived and returns its sink.

Sinks and checkpoints default to fresh folders under the shared checkpoint folder; pass the
same ones again to resume a stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.catalog import PANEL_KEY, load_catalog
from panelflow.operators.marks import high_water_marks
from panelflow.session import work_path
from panelflow.sources.warehouse import table_scan, target_exists
from panelflow.streaming import panel_stream as ps
from panelflow.tables import read_table, table_path


def _stream(spark: SparkSession, base: str, name: str,
            files_per_batch: int | None = None) -> DataFrame:
    """Stream a table, stored as one file or as a folder of files.

    The path is given as a pattern that only it matches: Spark streams a plain path only if it is
    a folder.
    """
    path = table_path(base, name)
    return ps.observation_stream(spark, f"{path[:-1]}[{path[-1]}]",
                                 read_table(spark, base, name).schema, files_per_batch)


def streaming_complete_panel(spark: SparkSession, base: str, sink: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Complete panel rows emitted once each as observations arrive."""
    return ps.complete_rows_stream(spark, _stream(spark, base, "observations"),
                                   load_catalog(spark, base),
                                   sink or work_path(spark, "complete_rows"),
                                   checkpoint or work_path(spark, "complete_rows_ckpt"))


def streaming_latest_complete_date(spark: SparkSession, base: str, sink: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Each panel's newest complete date seen in the observation stream."""
    return ps.latest_complete_dates_stream(spark, _stream(spark, base, "observations"),
                                           load_catalog(spark, base),
                                           sink or work_path(spark, "completed_dates"),
                                           checkpoint or work_path(spark, "completed_ckpt"))


def streaming_incremental_append(spark: SparkSession, base: str, target: str,
                                 checkpoint: str | None = None) -> DataFrame:
    """Append complete rows after each panel's mark as they arrive.

    The marks are those of the stream's first start. They are kept beside the checkpoint, so a
    restarted stream still loads dates that become complete behind newer ones.
    """
    checkpoint = checkpoint or work_path(spark, "append_ckpt")
    kept = f"{checkpoint.rstrip('/')}_marks"
    if not target_exists(spark, kept):
        high_water_marks(table_scan(spark, target)).select(PANEL_KEY, "mark").write.mode(
            "append").parquet(kept)
    marks = spark.read.parquet(kept)
    return ps.incremental_append_stream(spark, _stream(spark, base, "observations"),
                                        load_catalog(spark, base), marks, target, checkpoint)


def streaming_late_rows(spark: SparkSession, base: str, folder: str, delay_days: int = 30,
                        sink: str | None = None, stats: str | None = None,
                        checkpoint: str | None = None,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Counts of the rows dropped as too late, per micro-batch, for observation files arriving
    in ``folder``, one file per micro-batch in arrival order.

    Without ``files_per_batch``, all files that have arrived since the last run are one
    micro-batch, for deliveries of several files.
    """
    schema = read_table(spark, base, "observations").schema
    stream = ps.observation_stream(spark, folder, schema, files_per_batch)
    return ps.late_rows_stream(spark, stream, load_catalog(spark, base),
                               sink or work_path(spark, "timely_rows"),
                               stats or work_path(spark, "late_rows"),
                               checkpoint or work_path(spark, "late_rows_ckpt"), delay_days)


def streaming_payload_landing(spark: SparkSession, base: str, landed: str | None = None,
                              quarantine: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Land payload records as payloads arrive, each payload once across restarts."""
    return ps.payload_landing_stream(spark, _stream(spark, base, "api_payloads"),
                                     landed or work_path(spark, "landed_records"),
                                     quarantine or work_path(spark, "landed_quarantine"),
                                     checkpoint or work_path(spark, "landing_ckpt"))
