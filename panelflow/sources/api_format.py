"""The statistics API as a readable table: ``spark.read.format("series_api")``.

``register(spark)`` makes the name known to a session. Options:

``requests``  a JSON array of ``[response_id, panel_id, code, url]``, one for each request
``path``      in place of ``requests``, a folder of Parquet files with these columns, as in
              ``.load(path)``; the tasks share out its files and read them, so that it may be large
``token``     the access token, sent as the ``Authorization`` header of every request
``pause``     least seconds between the starts of any two requests of the whole read (default 1)
``tasks``     how many tasks read at once, each at its share of the total rate (default 1)
``timeout``   seconds to wait for an answer (default 30)

A row per request has ``body``, the answer unchanged, or ``error``, why there is none; errors name the
code and never hold the token. Filters such as ``panel_id = 500`` or ``code IN (...)`` leave out the
requests they exclude. Every action on the table asks again, except for repeated attempts of a task
within one: write the table first and read what was written.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import pyarrow.dataset as ds
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition)
from pyspark.sql.types import StructType

from panelflow.sources.api import _answer

SCHEMA = "response_id bigint, panel_id bigint, code string, body string, error string"
KEYS = ("response_id", "panel_id", "code")
ROWS_AT_ONCE = 64


class _Requests(InputPartition):
    """The requests of one of several tasks, as rows or as files that hold them."""

    def __init__(self, number: int, tasks: int, requests: list) -> None:
        super().__init__(number)
        self.tasks = tasks
        self.requests = requests


class SeriesApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.store = None  # the file system of stored requests
        if "path" in options:
            stored = ds.dataset(options["path"], format="parquet")
            self.store, self.requests = stored.filesystem, stored.files
        else:
            self.requests = json.loads(options.get("requests", "[]"))
        self.wanted: list[tuple[str, list]] = []  # columns and their wanted values
        self.token = options.get("token")
        self.pause = float(options.get("pause", 1))
        self.tasks = int(options.get("tasks", 1))
        self.timeout = float(options.get("timeout", 30))

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Apply equality with constants to the requests; leave other conditions to Spark."""
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if column in KEYS:
                wanted = condition.value if isinstance(condition, In) else [condition.value]
                self.wanted.append((column, wanted))
                if not self.store:
                    at = KEYS.index(column)
                    self.requests = [r for r in self.requests if r[at] in wanted]
            else:
                yield condition

    def partitions(self) -> list[_Requests]:
        tasks = max(1, min(self.tasks, len(self.requests)))
        return [_Requests(k, tasks, self.requests[k::tasks]) for k in range(tasks)]

    def _rows(self, partition: _Requests) -> Iterator[list]:
        if not self.store:
            yield from partition.requests
            return
        condition = None
        for column, wanted in self.wanted:
            is_wanted = ds.field(column).isin(wanted)
            condition = is_wanted if condition is None else condition & is_wanted
        for file in partition.requests:
            for batch in ds.dataset(file, format="parquet", filesystem=self.store).to_batches(
                    columns=[*KEYS, "url"], filter=condition, batch_size=ROWS_AT_ONCE,
                    batch_readahead=1, fragment_readahead=1):
                yield from zip(*(column.to_pylist() for column in batch.columns))

    def read(self, partition: _Requests) -> Iterator[tuple]:
        share = partition.tasks * self.pause
        # Tasks start one pause apart, so that their requests alternate.
        due = time.monotonic() + partition.value * self.pause
        for response_id, panel_id, code, url in self._rows(partition):
            time.sleep(max(0.0, due - time.monotonic()))
            due = time.monotonic() + share
            try:
                _, body, error = _answer(url, self.token, self.timeout)
            except ValueError:  # an address that can't be read; it may hold the token
                body, error = None, "unreadable address"
            if error is not None:
                error = f"{code}: {error}"
                if self.token:
                    error = error.replace(self.token, "***")
            yield response_id, panel_id, code, body, error


class SeriesApi(DataSource):
    """Reads responses of the statistics API."""

    @classmethod
    def name(cls) -> str:
        return "series_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> SeriesApiReader:
        return SeriesApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``series_api`` readable by name in this session, filters included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SeriesApi)
