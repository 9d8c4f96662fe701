"""Fetching series payloads from the statistics API on the executors.

The requests are a DataFrame (one row per panel and series, built from the registered panels
and the catalog), dealt out to a stated number of tasks. Each task fetches its rows one at a
time at its share of the total request rate. Bodies are landed raw, with an id, the HTTP status
and the fetch time, for validation downstream. A request without an answer lands too, with the
reason, so one failure costs no other fetch. The token goes into the ``Authorization`` header
only.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.catalog import PANEL_KEY, SeriesCatalog

RESPONSE_SCHEMA = ("panel_id bigint, code string, fetched_at timestamp_ntz, http_status int, "
                   "body string, error string")
DEFAULT_URL = "{base_url}/{code}"


def fetch_requests(panels: DataFrame, catalog: SeriesCatalog, base_url: str,
                   url_template: str = DEFAULT_URL) -> DataFrame:
    """``(panel_id, code, url)``: every catalog series of every registered panel."""
    codes = F.array(*[F.lit(c) for c in catalog.codes])
    url = F.lit(url_template.replace("{base_url}", base_url.rstrip("/")))
    url = F.replace(url, F.lit("{panel_id}"), F.col(PANEL_KEY).cast("string"))
    return (panels.where(F.col(PANEL_KEY).isNotNull())
            .select(PANEL_KEY, F.explode(codes).alias("code"))
            .withColumn("url", F.replace(url, F.lit("{code}"), F.col("code"))))


def _answer(url: str, token: str | None, timeout_seconds: float
            ) -> tuple[int | None, str | None, str | None]:
    """Status, body and, if no whole answer came, the reason."""
    request = urllib.request.Request(url)
    if token:
        request.add_header("Authorization", token)
    try:
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                status = response.status or 200  # schemes other than HTTP have no status
                return status, response.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode("utf-8", errors="replace"), None
    except (OSError, http.client.HTTPException) as failure:
        return None, None, f"{type(failure).__name__}: {getattr(failure, 'reason', failure)}"


def series_source(requests: DataFrame, token: str | None = None,
                  requests_per_second: float = 1.0, timeout_seconds: float = 30.0,
                  tasks: int = 1) -> DataFrame:
    """Fetch the ``url`` of every ``(panel_id, code)`` request; returns the raw responses.

    ``tasks`` tasks fetch in parallel and share ``requests_per_second`` equally, so the total
    rate holds whatever their number. ``payload_id`` is a hash of the request and its time.
    Call this once per run and write the result: every action on it fetches again.
    """
    pause = tasks / requests_per_second

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        due = time.monotonic()
        for batch in batches:
            out = []
            for panel_id, code, url in zip(batch[PANEL_KEY], batch["code"], batch["url"]):
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + pause
                answer = _answer(url, token, timeout_seconds)
                out.append((panel_id, code, dt.datetime.now(dt.UTC).replace(tzinfo=None), *answer))
            table = pd.DataFrame(out, columns=["panel_id", "code", "fetched_at", "http_status",
                                               "body", "error"])
            yield table.astype({"http_status": "Int32"})

    dealt = requests.select(PANEL_KEY, "code", "url").repartition(tasks, PANEL_KEY, "code")
    return dealt.mapInPandas(fetch, RESPONSE_SCHEMA).select(
        F.xxhash64("panel_id", "code", F.col("fetched_at").cast("string")).alias("payload_id"),
        "*")
