"""Compare rows and column types with reference SQL for queries not covered by restart tests."""

import pytest

from tests.plans.cases import (
    OTHER_BATCHES,
    SKEW_HANDLING_BATCHES,
    Query,
    run_cases,
    get_reference_sql,
)
from tests.support import assert_matches_sql

CASES = [(query, "large") for query in SKEW_HANDLING_BATCHES] + [
    (query, "small") for query in SKEW_HANDLING_BATCHES + OTHER_BATCHES
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    def check_query(session, query: Query, _: str) -> None:
        assert (
            assert_matches_sql(
                query(session, data_dir), get_reference_sql(query), data_dir
            )
            > 0
        )

    yield from run_cases(request, spark, check_query)


@pytest.mark.parametrize(("query", "size"), CASES)
def test_matches_reference_sql(outcomes, query, size):
    outcomes[query, size].result()
