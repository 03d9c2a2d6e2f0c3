"""Physical plan shape: shuffles, pruning, pushdown and no Python in batch jobs."""

from __future__ import annotations

from shopstream.plans import clicks, mirror


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_to_report_plan_budget(spark, sf_small):
    # decode -> flags -> browser report: the window's shuffle is reused by the
    # carry join; the report adds one aggregation shuffle.
    plan = plan_text(clicks.channel_browser(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_all_reports_flag_clicks_once(spark, sf_small):
    assert plan_text(clicks.click_metrics_backfill(spark, sf_small)).count("lag(") <= 2


def test_mirror_state_plan(spark, sf_small):
    plan = plan_text(mirror.mirror_merge_base(spark, sf_small))
    assert "Python" not in plan
    assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(clicks.channel_hits(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in plan
    scan = plan_text(mirror.mirror_table_scan(spark, sf_small))
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,mysql.mall.orders)]" in scan


def test_parse_runs_once(spark, sf_small):
    optimized = clicks.click_decode(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1
    assert optimized.count("from_json") == 1
