"""Approximate diagnostics against their exact counterparts."""

from pyspark.sql import functions as F

from panelflow.catalog import load_catalog
from panelflow.operators import quality
from panelflow.plans import diagnostics


def test_distinct_dates_within_five_percent(spark, sf001):
    est = {(r.panel_id, r.series): r.est_dates
           for r in diagnostics.approx_distinct_dates(spark, sf001).collect()}
    exact = {(r.panel_id, r.series): r.dates
             for r in diagnostics.series_coverage(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_complete_dates_within_five_percent(spark, sf001):
    est = {r.panel_id: r.est_complete_dates
           for r in diagnostics.approx_complete_dates(spark, sf001).collect()}
    exact = {r.panel_id: r.complete_dates
             for r in diagnostics.complete_date_share(spark, sf001).collect() if r.complete_dates}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quartile_ranks_within_one_percent(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    catalog = load_catalog(spark, sf001)
    facts = quality.distinct_facts(obs, catalog)
    names = dict(enumerate(catalog.names))
    values = {}
    for r in facts.groupBy("position").agg(F.sort_array(F.collect_list("valor")).alias("v")) \
            .collect():
        values[names[r.position]] = r.v
    for r in diagnostics.approx_value_quantiles(spark, sf001).collect():
        v = values[r.series]
        assert r.n == len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
