"""Compare every query that has a SQL definition with its DuckDB result, row by row."""

import pytest

from tests.support import assert_matches_sql
from tillcast.queries.definitions import has_sql_definition, load_sql_definition
from tillcast.queries.listing import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("predictions", "validation"))
    and name not in ("baseline_scores", "gated_retraining")
] + ["stream_customer_scoring"]


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, runner):
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            runner.start(
                [QUERIES[params["name"]]], request.getfixturevalue(params["dataset"])
            )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_query_matches_sql_definition(request, runner, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    rows = runner.rows(QUERIES[name], data_dir)
    assert rows
    assert_matches_sql(rows, load_sql_definition(name), data_dir)
