"""Compare every job that has an exact result with its DuckDB reference query, on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from fenceline.cli import discover_jobs
from fenceline.operators import joins, quantiles, splitting
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()

# Matches a cross join, a row-at-a-time Python UDF, or an unpartitioned window (its spec starts with the ordering or frame).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((specified|[^,]* (ASC|DESC) )"
)


def get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@contextmanager
def force_large_table_paths(spark):
    """Force small tables through the large-table code paths: salted shuffle joins and multi-pass quantile and split searches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 10)
        patch.setattr(joins, "_SAMPLE_FRACTION", 0.5)
        patch.setattr(quantiles, "_SORTABLE_SIZE", 3)
        patch.setattr(splitting, "_DIGITS_PER_PASS", 1)
        patch.setattr(splitting, "_FEW_ROWS", 5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module", params=["typical", "odd, as if large", "empty"])
def sources(request, spark):
    dataset, _, simulate_large = request.param.partition(",")
    with force_large_table_paths(spark) if simulate_large else nullcontext():
        yield request.getfixturevalue(f"{dataset}_sources")


@pytest.fixture(scope="module")
def comparisons(request, spark, sources):
    """Yield a comparison future per selected job. Jobs on small tables are latency-bound, so they run concurrently."""
    selected_jobs = (
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, sources)
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
        assert_matches_sql(result_df, sources, get_reference_sql(name))

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(check_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
