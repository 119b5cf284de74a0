"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from plantledger import specs
from plantledger.jobs import discover_jobs
from plantledger.operators import joins
from plantledger.operators.ordered import BLOCK_ROWS_SETTING
from tests.datasets import make_dirty_tables
from tests.support import assert_matches_sql, write_dataset

JOBS = {name: job for name, job in discover_jobs().items() if name in specs.names()}

SKEW_HANDLING_JOBS = [
    "check_change_feed",
    "check_roster_feed",
    "nested_ingredient_trace",
    "price_change_audit",
    "recipe_unit_cost_history",
    "similar_recipes",
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run the SQL comparisons concurrently, since each job uses only one core on small tables."""

    def compare_job(name, dataset_dir):
        assert_matches_sql(
            JOBS[name](spark, dataset_dir), dataset_dir, specs.load(name)
        )

    @cache
    def compare_jobs(job_names, dataset_dir):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(compare_job, name, dataset_dir)
                for name in reversed(job_names)
            }

    return compare_jobs


@pytest.fixture
def check(request, outcomes, name):
    """Return a callable that re-raises this job's failure, if any.

    The first parametrized case of a test runs the jobs for all of its selected cases.
    """
    selected_items = [
        item for item in request.session.items if item.function is request.function
    ]
    job_names = tuple(item.callspec.params["name"] for item in selected_items)
    return lambda dataset_dir: outcomes(job_names, dataset_dir)[name].result()


@pytest.fixture(scope="module")
def other_mess(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **make_dirty_tables(seed=2))


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_matches_sql_with_skew_handling_forced(check, other_mess, setting, monkeypatch):
    setting(BLOCK_ROWS_SETTING, 2)
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_PLAIN_FAN_OUT", 0)
    check(other_mess)


@pytest.mark.parametrize("name", ["apply_production_changes", "cost_ledger"])
def test_matches_sql_with_shifts_split_into_blocks(check, other_mess, setting):
    setting(BLOCK_ROWS_SETTING, 12)
    check(other_mess)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_without_broadcast_joins_or_ansi_mode(
    check, sample, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.ansi.enabled", False)
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    check(sample)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_empty_tables(check, empty):
    check(empty)
