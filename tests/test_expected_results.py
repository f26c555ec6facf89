"""Check each built-in query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from guildbook.plans import get_builtin_queries
from tests.support import LARGE_CLUSTER_SETTINGS, assert_same_rows, run_sql, settings

CASES = {
    name: (query, sql)
    for name, query in get_builtin_queries().items()
    if find_spec(beside := f"{query.__module__}_sql")
    and (sql := getattr(import_module(beside), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    """Run the selected queries concurrently on one dataset, returning futures of (actual, expected) by query name.

    The edge-case ("awkward") dataset runs with large-cluster settings, in a time zone far from UTC.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    conf_overrides = (
        LARGE_CLUSTER_SETTINGS | {"spark.sql.session.timeZone": "Pacific/Honolulu"}
        if request.param == "awkward"
        else {}
    )

    def run_case(name: str):
        query, sql = CASES[name]
        expected = run_sql(sql, data_dir)
        assert (
            expected.num_rows > 0 or request.param == "empty"
        ), "these tables do not exercise the query"
        return query(spark, data_dir).toArrow(), expected

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return {
            case["name"]: pool.submit(run_case, case["name"])
            for case in selected_cases
            if case["outcomes"] == request.param
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())
