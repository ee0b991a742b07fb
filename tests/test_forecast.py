import numpy as np
import pytest

from shiplag.forecast import queries, segments, trend
from shiplag.reports.queries import monthly_revenue
from shiplag.reports.revenue import revenue_by_month
from tests.builders import make_warehouse, orders_with_items
from tests.compare import assert_same_rows, collect_sorted_rows

JANUARY = "1/1/2024 0:00"
MARCH = "3/1/2024 0:00"
JULY = "7/1/2024 0:00"


def make_sales_warehouse(spark, *orders, price=10.0):
    return make_warehouse(
        spark, products=[{"product_price": price}], **orders_with_items(*orders)
    )


@pytest.mark.parametrize(
    "orders, price, summary",
    [
        ([(JANUARY, 10)], 10.0, (1, 0.0, 100.0, None, 1.0, 1200.0, 1200.0, "$1,200")),
        (
            [(JANUARY, 1), (JULY, 1)],
            10.0,
            (2, 0.0, 10.0, 1.0, 1.0, 120.0, 120.0, "$120"),
        ),
        (
            [(JANUARY, 2), (JULY, 1)],
            10.0,
            (2, -10.0, 20.0, 1.0, 1.0, -660.0, -660.0, "$-660"),
        ),
        ([(JANUARY, 2), (JULY, 1)], 0.0, (2, 0.0, 0.0, 1.0, None, 0.0, None, None)),
        ([("soon", 1)], 10.0, (0, None, None, None, 1.0, None, None, None)),
    ],
    ids=["one month", "equal months", "falling", "no revenue", "no dates"],
)
def test_summary_of_degenerate_histories(spark, orders, price, summary):
    by_month = revenue_by_month(make_sales_warehouse(spark, *orders, price=price))
    assert_same_rows(collect_sorted_rows(trend.summarise(by_month)), [summary])


def test_horizon_sets_number_of_forecast_months(spark):
    by_month = revenue_by_month(make_sales_warehouse(spark, (JANUARY, 1), (JULY, 2)))
    assert collect_sorted_rows(trend.forecast_months(by_month, horizon=2)) == [
        (2, 30.0, 30.0),
        (3, 40.0, 40.0),
    ]
    assert trend.summarise(by_month, horizon=2).first().projected_revenue == 70.0
    with pytest.raises(ValueError, match="horizon"):
        trend.trend_series(by_month, horizon=0)


def test_backtest_excludes_target_month_from_training(spark):
    by_month = revenue_by_month(
        make_sales_warehouse(spark, (JANUARY, 1), (MARCH, 2), (JULY, 50))
    )
    assert collect_sorted_rows(trend.backtest(by_month)) == [
        (2, 1, "2024-07", 30.0, 500.0)
    ]


def test_product_forecast_is_flat_with_one_month_of_history(spark):
    forecast = segments.forecast_by_product(
        make_sales_warehouse(spark, (JANUARY, 2), ("soon", 7))
    )
    assert collect_sorted_rows(forecast) == [(1, 1, 240.0, 1.0, 240.0)]


def test_linear_trend_matches_numpy_polyfit(spark, data_dir):
    months = collect_sorted_rows(
        monthly_revenue(spark, data_dir), "month_index", "total_revenue"
    )
    indexes, revenues = np.array(months).T
    summary = queries.forecast_summary(spark, data_dir).first()
    assert [summary.slope, summary.intercept] == pytest.approx(
        np.polyfit(indexes, revenues, 1)
    )
    assert summary.r2 == pytest.approx(np.corrcoef(indexes, revenues)[0, 1] ** 2)


def test_market_forecasts_sum_to_overall_forecast(spark, data_dir):
    markets = queries.forecast_by_market(spark, data_dir).groupBy("month_index")
    overall = queries.forecast_revenue_at_risk(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(markets.sum("future_revenue")),
        collect_sorted_rows(overall, "month_index", "future_revenue"),
    )
