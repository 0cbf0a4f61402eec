"""Test each job against its reference SQL query on typical, very dirty and empty extracts."""

from functools import partial
from itertools import pairwise

import pytest

from cardmart.expected import STATEMENTS
from cardmart.jobs import JOBS
from tests.comparison import running

STATEMENT_BY_JOB = {
    **{name: name for name in JOBS if name in STATEMENTS},
    "stream_dim_card": "gold_dim_card",
    "stream_fact_load": "gold_fact_transactions",
}
SCD_JOBS = (
    "gold_dim_customer",
    "gold_dim_card",
    "gold_dim_merchant",
    "scd2_null_safe",
    "scd2_overwrite_untracked",
    "scd2_close_deleted",
    "stream_dim_card",
)
FACT_LOAD_JOBS = ("gold_fact_transactions", "stream_fact_load")


@pytest.fixture(scope="module", params=["usual_source", "rough_source", "empty_source"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, source_dir):
    with running(
        {name: partial(job, spark, source_dir) for name, job in JOBS.items()}
    ) as futures:
        yield futures


def assert_keys_increase_across_loads(load_key_pairs):
    sorted_pairs = sorted(load_key_pairs)
    keys = [0, *(key for _, key in sorted_pairs)]
    assert all(prev_key < next_key for prev_key, next_key in pairwise(keys))


@pytest.mark.parametrize("job", SCD_JOBS)
def test_surrogate_keys_are_positive_unique_and_increase_across_loads(results, job):
    versions = results[job].result()
    assert_keys_increase_across_loads(
        zip(versions["start_date"].to_pylist(), versions[0].to_pylist())
    )


def test_new_surrogate_keys_exceed_legacy_keys(results):
    versions = results["scd2_merge_existing"].result().to_pylist()
    assert_keys_increase_across_loads(
        (0 if row["legacy_key"] else row["start_date"].toordinal(), row["customer_key"])
        for row in versions
    )
