"""Tests for every plan with an exact result against a SQL or pure-Python reference."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.slow_plans import ReferencePlans
from tests.support import to_multiset, run_sql
from threadmill.plans import sql
from threadmill.plans.catalog import discover_plans

PLANS = discover_plans()
STATEMENTS = sql.load_statements()
PAGE_PLANS = sorted(name for name in vars(ReferencePlans) if not name.startswith("_"))
PROPERTY_TESTED_PLANS = {
    "approx_distinct_commenters",
    "approx_reply_delay_quantiles",
    "approx_seen_filter",
    "board_classifier",
    "comment_volume_model",
    "commenter_communities",
    "commenter_reply_rank",
    "news_topics",
    "paged_thread_export",
}

get_reference_plans = cache(ReferencePlans)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a lookup for a plan's columns and rows. Selected plans run concurrently to save minutes."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected_plans = [
        spec.params["plan"] for spec in callspecs if spec and "plan" in spec.params
    ]

    def run_plan(plan, data_dir):
        result_df = PLANS[plan](spark, data_dir)
        return result_df.columns, to_multiset(result_df)

    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_plans(data_dir):
            return {
                plan: pool.submit(run_plan, plan, data_dir)
                for plan in dict.fromkeys(selected_plans)
            }

        yield lambda plan, data_dir: submit_plans(data_dir)[plan].result()


@pytest.mark.parametrize("plan", sorted(STATEMENTS))
def test_plan_matches_sql_reference(result_of, data_dir, plan):
    columns, rows = run_sql(data_dir, STATEMENTS[plan])
    assert rows
    assert result_of(plan, data_dir) == (columns, to_multiset(rows))


@pytest.mark.parametrize("plan", PAGE_PLANS)
def test_plan_matches_python_reference(result_of, data_dir, plan):
    expected = to_multiset(getattr(get_reference_plans(data_dir), plan)())
    assert expected
    assert result_of(plan, data_dir)[1] == expected
