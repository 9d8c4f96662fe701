"""Fetching series over file URLs with bodies made up for the test."""

import os
import time

from panelflow.catalog import SeriesCatalog
from panelflow.plans.fetch import land_responses
from panelflow.sources.api import fetch_requests

CATALOG = SeriesCatalog(("usd", "usd_of"), ("a", "b"))
TEMPLATE = "{base_url}/{panel_id}/{code}"


def serve(root: str, panel_id: int, **bodies: str) -> None:
    os.makedirs(os.path.join(root, str(panel_id)))
    for code, body in bodies.items():
        with open(os.path.join(root, str(panel_id), code), "w") as f:
            f.write(body)


def test_all_tasks_share_one_request_rate(spark, scratch):
    panels = spark.createDataFrame([(i,) for i in range(8)], "panel_id bigint")
    requests = fetch_requests(panels, CATALOG, f"file://{scratch}/none", TEMPLATE)
    begin = time.monotonic()
    landed = land_responses(requests, requests_per_second=8, tasks=2)
    # Each of the two tasks makes at most four requests a second after its first one.
    assert landed.count() == 16 and time.monotonic() - begin > (16 / 2 - 1) / 4
