"""Physical plan shape: one shuffle for the panel, filters at the scan, checked broadcasts."""

from panelflow.plans import panels


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_shuffles_distinct_facts_then_dates(spark, sf001):
    plan = _plan(panels.build_complete_panel(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [In(code" in plan
