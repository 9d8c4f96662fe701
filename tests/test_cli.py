"""The command line runs a read-only job and writes its result."""

import os

from panelflow.__main__ import main
from panelflow.plans.panels import build_complete_panel


def test_run_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "panel")
    assert main(["--master", "local[4]", "run", "build_complete_panel", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == build_complete_panel(spark, sf0001).count()
