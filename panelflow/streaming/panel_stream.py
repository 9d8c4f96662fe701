"""Structured Streaming jobs over arriving observations and payloads.

* ``complete_rows_stream``: complete panel rows as soon as a date becomes complete or gains a
  value. State is kept per panel and quarter in Spark's state store (the distinct valid facts
  seen so far), so each micro-batch costs what it brings, and a restart resumes from the
  checkpoint without losing or repeating rows. Values only add rows, so the union of all
  emitted rows equals the batch panel on the whole input.
* ``latest_complete_dates_stream``: a built-in streaming aggregation of a bit mask of the
  series present per ``(panel, date)``; completed dates are written per micro-batch.
* ``late_rows_stream``: lands observations once and reports how many Spark dropped because they
  arrived behind the event-time watermark.
* The continuous append and payload landing reuse the batch writers inside ``foreachBatch``,
  made idempotent so a replayed micro-batch writes nothing twice.

Every job here runs with ``trigger(availableNow=True)`` by default: it consumes what has
arrived, stops, and can be started again later from the same checkpoint.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelflow.catalog import DATE_COL, PANEL_KEY, VALUE_COL, SeriesCatalog
from panelflow.operators.align import all_present, present_series, valid_facts
from panelflow.operators.marks import after_mark
from panelflow.operators.quality import valid_observations

FACT_COLUMNS = ["_day", "position", VALUE_COL]
FACT_STATE = T.StructType([T.StructField("days", T.ArrayType(T.IntegerType())),
                           T.StructField("positions", T.ArrayType(T.IntegerType())),
                           T.StructField("valores", T.ArrayType(T.DoubleType()))])
ROWS_AT_ONCE = 4096


def observation_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, or one file, as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _new_combinations(facts: list[list], n_known: int, n_series: int
                      ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Days and values of the complete rows that use a fact after the first ``n_known``."""
    day, position, value = map(np.array, facts)
    order = np.lexsort((position, day))
    day, position, value = day[order], position[order], value[order]
    new = order >= n_known
    days, begins, counts = np.unique(day, return_index=True, return_counts=True)
    first = np.ones(len(day), bool)  # of its day and series
    first[1:] = (day[1:] != day[:-1]) | (position[1:] != position[:-1])
    complete = (np.add.reduceat(first.astype(int), begins) == n_series) & np.logical_or.reduceat(
        new, begins)
    single = complete & (counts == n_series)
    if single.any():
        yield days[single], value[np.repeat(single, counts)].reshape(-1, n_series)
    for k in np.flatnonzero(complete & ~single):
        places = np.arange(begins[k], begins[k] + counts[k])
        choices = itertools.product(*np.split(places, np.flatnonzero(first[places])[1:]))
        while some := list(itertools.islice(choices, ROWS_AT_ONCE)):
            rows = np.array(some)
            rows = rows[new[rows].any(axis=1)]
            if len(rows):
                yield np.full(len(rows), days[k]), value[rows]


def _new_rows_emitter(n_series: int, keys: tuple[str, ...]):
    """State update of a quarter: remember distinct facts, emit combinations using a new one."""

    def emit(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict.fromkeys(zip(*state.get)) if state.exists else {}  # in order of arrival
        n_known = len(known)
        for facts in batches:
            known.update(dict.fromkeys(zip(*(facts[c].tolist() for c in FACT_COLUMNS))))
        if len(known) == n_known:
            return
        columns = [list(c) for c in zip(*known)]
        state.update(tuple(columns))
        for days, values in _new_combinations(columns, n_known, n_series):
            yield pd.DataFrame(dict(zip(keys, key)) | {"_day": days} | {
                f"_s{i}": values[:, i] for i in range(n_series)})

    return emit


def complete_rows(facts: DataFrame, catalog: SeriesCatalog,
                  keys: tuple[str, ...] = (PANEL_KEY,)) -> DataFrame:
    """Streaming complete panel rows from a stream of facts ``(*keys, fecha, position, valor)``.

    A call of the state update costs far more than the few facts of a date, so each handles the
    dates of a quarter.
    """
    out_schema = T.StructType(
        [T.StructField(k, facts.schema[k].dataType) for k in keys]
        + [T.StructField("_day", T.IntegerType())]
        + [T.StructField(f"_s{i}", T.DoubleType()) for i in range(catalog.size)])
    rows = (facts.select(*keys, (F.year(DATE_COL) * 4 + F.quarter(DATE_COL)).alias("_quarter"),
                         F.unix_date(DATE_COL).alias("_day"), "position", VALUE_COL)
            .groupBy(*keys, "_quarter")
            .applyInPandasWithState(_new_rows_emitter(catalog.size, keys), out_schema,
                                    FACT_STATE, "append", GroupStateTimeout.NoTimeout))
    return rows.select(*keys, F.date_from_unix_date("_day").alias(DATE_COL),
                       *[F.col(f"_s{i}").alias(n) for i, n in enumerate(catalog.names)])


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str,
                available_now: bool = True) -> None:
    """Write a stream to a Parquet folder (exactly once via the sink's log) and wait."""
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()


def complete_rows_stream(spark: SparkSession, observations: DataFrame,
                         catalog: SeriesCatalog, sink: str, checkpoint: str) -> DataFrame:
    """Run the complete-row stream over ``observations`` (a streaming frame) into ``sink``;
    returns everything emitted so far."""
    run_to_sink(complete_rows(valid_facts(observations, catalog), catalog), sink, checkpoint)
    return spark.read.parquet(sink)


def incremental_append_stream(spark: SparkSession, observations: DataFrame,
                              catalog: SeriesCatalog, marks: DataFrame, target: str,
                              checkpoint: str) -> DataFrame:
    """Append complete rows dated after each panel's fixed mark to ``target`` as they arrive.

    ``marks`` must be fixed (staged) before the stream starts. Rows after a mark are never in
    the target before the stream, so a replayed micro-batch appends only the rows it does not
    find there: the effect is exactly once. Returns the rows appended by the stream so far.
    """
    from panelflow.sources.warehouse import append_rows, table_scan

    marks = marks.select(PANEL_KEY, "mark")
    facts = (valid_facts(observations, catalog).join(marks, PANEL_KEY, "left")
             .where(after_mark(F.col(DATE_COL), F.col("mark"))).drop("mark"))
    columns = table_scan(spark, target).columns

    def appended_rows() -> DataFrame:
        # Stored rows after a fixed mark can only come from this stream; rows with a null
        # key or date were stored before it (the stream never emits them).
        stored = table_scan(spark, target).where(F.col(PANEL_KEY).isNotNull()
                                                 & F.col(DATE_COL).isNotNull())
        return (stored.join(marks, PANEL_KEY, "left")
                .where(after_mark(F.col(DATE_COL), F.col("mark"))).select(*columns))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        already = appended_rows()
        fresh = batch.select(*columns).join(already, columns, "left_anti").persist()
        try:
            if fresh.limit(1).count():
                append_rows(spark, fresh, target)
        finally:
            fresh.unpersist()

    query = (complete_rows(facts, catalog).writeStream.foreachBatch(append_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return appended_rows()


def completed_dates(observations: DataFrame, catalog: SeriesCatalog) -> DataFrame:
    """Streaming ``(panel_id, fecha, complete)``: whether all series have a value by now."""
    return (valid_facts(observations, catalog).groupBy(PANEL_KEY, DATE_COL)
            .agg(*present_series(catalog))
            .select(PANEL_KEY, DATE_COL, all_present(catalog).alias("complete")))


def latest_complete_dates_stream(spark: SparkSession, observations: DataFrame,
                                 catalog: SeriesCatalog, sink: str,
                                 checkpoint: str) -> DataFrame:
    """Track each panel's newest complete date; returns ``(panel_id, last_complete)``.

    Each micro-batch writes the dates that are complete after it into its own folder
    (overwritten on replay, so a repeated batch changes nothing); the answer is the greatest
    completed date per panel across them.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where("complete").select(PANEL_KEY, DATE_COL).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))

    query = (completed_dates(observations, catalog).writeStream.outputMode("update")
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(sink).groupBy(PANEL_KEY)
            .agg(F.max(DATE_COL).alias("last_complete")))


def late_rows_stream(spark: SparkSession, observations: DataFrame, catalog: SeriesCatalog,
                     sink: str, stats: str, checkpoint: str, delay_days: int = 30) -> DataFrame:
    """Land each valid observation once, by ``obs_id``, and report how many came too late.

    Spark drops the observations dated before its event-time watermark, which trails the
    newest date seen by ``delay_days``; only ids newer than that are remembered. At its end a
    run adds ``(batch_id, input_rows, late_rows, watermark)`` of its micro-batches to ``stats``,
    as far back as ``spark.sql.streaming.numRecentProgressUpdates`` keeps them. Returns those
    of all runs.
    """
    fresh = (valid_observations(observations, catalog)
             .withColumn("event_time", F.col(DATE_COL).cast("timestamp"))
             .withWatermark("event_time", f"{delay_days} days")
             .dropDuplicatesWithinWatermark(["obs_id"]).drop("event_time"))
    query = (fresh.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    reports = [(p.batchId, p.numInputRows,
                sum(s.numRowsDroppedByWatermark for s in p.stateOperators),
                p.eventTime.get("watermark")) for p in query.recentProgress if p.numInputRows]
    spark.createDataFrame(
        reports, "batch_id bigint, input_rows bigint, late_rows bigint, watermark string"
    ).withColumn("watermark", F.to_timestamp("watermark")).write.mode("append").parquet(stats)
    return spark.read.parquet(stats)


def payload_landing_stream(spark: SparkSession, payloads: DataFrame, landed: str,
                           quarantine: str, checkpoint: str) -> DataFrame:
    """Land payload records as payloads arrive; each payload id lands once even when a copy
    arrives again or a micro-batch is replayed. Returns the landed table."""
    from panelflow.plans.staging import land_records
    from panelflow.sources.warehouse import table_scan

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            land_records(spark, batch, landed, quarantine)
        finally:
            batch.unpersist()

    query = (payloads.writeStream.foreachBatch(land_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table_scan(spark, landed)
