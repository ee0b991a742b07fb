"""Cross-check every query that can be expressed in SQL against its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import shiplag
from shiplag.catalog import named_queries
from shiplag.crosscheck import duckdb_sql
from tests.compare import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = {
    **{
        path.stem: path.stem
        for path in sorted(Path(shiplag.__file__).parent.glob("*/sql/*.sql"))
        if path.stem in QUERIES
    },
    "delivery_report_job": "delivery_headlines",
    "revenue_forecast_job": "revenue_trend",
    "stream_orders_upsert": "load_orders",
}

# These queries return a fixed set of rows or branch on their input before building a plan.
EMPTY_INPUT_SPECIAL_CASES = [
    "avg_late_risk_rate",
    "customer_risk_ranking",
    "delivery_report_job",
    "late_risk_drift_job",
    "late_risk_one_hot",
    "feed_number_audit",
    "feed_reject_audit",
    "forecast_purge_effect",
    "forecast_summary",
    "order_line_mart",
    "purge_until_stable",
    "revenue_at_risk",
    "revenue_at_risk_by_destination",
    "revenue_forecast_job",
    "stream_csv_ingest",
    "stream_late_rate_by_mode",
    "warehouse_full_refresh",
    "warehouse_incremental_load",
]

CASES = [
    *((name, dataset) for name in STATEMENTS for dataset in ("data_dir", "odd_dir")),
    *((name, "empty_dir") for name in EMPTY_INPUT_SPECIAL_CASES),
]
# Dates in odd_dir span 8,000 years (millions of days). test_by_hand.py covers the backlog edge cases.
CASES.remove(("daily_shipment_backlog", "odd_dir"))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare(name, input_dir):
        assert_matches_sql(
            QUERIES[name](spark, input_dir), duckdb_sql(STATEMENTS[name]), input_dir
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(compare, name, request.getfixturevalue(dataset))
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
