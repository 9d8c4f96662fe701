"""Landing a fresh fetch of every registered panel's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.catalog import load_catalog
from panelflow.session import work_path
from panelflow.sources.api import DEFAULT_URL, fetch_requests, series_source
from panelflow.tables import read_table


def land_responses(requests: DataFrame, landed: str | None = None, **settings) -> DataFrame:
    """Fetch all requests and land the raw responses once (written before anything reads them,
    so the API is called once per request). ``settings`` are those of ``series_source``."""
    spark = requests.sparkSession
    landed = landed or work_path(spark, "fetched_payloads")
    series_source(requests, **settings).write.parquet(landed)
    return spark.read.parquet(landed)


def series_payload_fetch(spark: SparkSession, base: str, base_url: str,
                         url_template: str = DEFAULT_URL, landed: str | None = None,
                         **settings) -> DataFrame:
    """Fetch and land each catalog series of each registered panel."""
    requests = fetch_requests(read_table(spark, base, "panels"), load_catalog(spark, base),
                              base_url, url_template)
    return land_responses(requests, landed, **settings)
