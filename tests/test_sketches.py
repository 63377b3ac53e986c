"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from tests.support import run_sql
from tillcast.operators.rfm import FEATURES
from tillcast.queries import features, insights, quality
from tillcast.queries.definitions import load_sql_definition


def assert_heavy_hitters_found(rows, exact_counts: dict[int, int]):
    total = sum(exact_counts.values())
    estimates = {row.customer_id: row.line_estimate for row in rows}
    assert len(estimates) == len(rows)
    assert {row.total_lines for row in rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= total / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total / 2000
        assert abs(estimate - exact_counts[key]) <= total / 2000


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
class TestOnWholeDatasets:
    @pytest.fixture
    def data_dir(self, request, dataset):
        return request.getfixturevalue(dataset)

    def test_approx_active_customers_within_error_bounds(self, runner, data_dir):
        _, exact_rows = run_sql(load_sql_definition("active_customers"), data_dir)
        exact_counts = {row[:2]: row[2:] for row in exact_rows}
        estimates = runner.rows(insights.approx_active_customers, data_dir)
        assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
        for row in estimates:
            customer_count, line_count = exact_counts[row[:2]]
            assert row.customers == pytest.approx(customer_count, rel=0.03, abs=1)
            assert row.line_count == line_count

    def test_approx_heavy_customers_within_error_bounds(self, runner, data_dir):
        sql = f"SELECT customer_id, line_count FROM ({load_sql_definition('lifetime_spend')})"
        heavy_hitters = runner.rows(quality.approx_heavy_customers, data_dir)
        assert_heavy_hitters_found(heavy_hitters, dict(run_sql(sql, data_dir)[1]))
