"""Revenue trends per market or product, all fitted in a single aggregation.

All segments share the same month index, and months without sales count as zero revenue.
Those months contribute nothing to the least-squares sums, so they are never zero-filled and the
cost scales with the sales data rather than with segments times months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.forecast.trend import (
    HORIZON,
    projected_revenue,
    validate_horizon,
    trend_at,
)
from shiplag.functions.numbers import zero_if_null, ratio_of_sums
from shiplag.operators.months import all_months_window, with_month_index
from shiplag.reports import grains
from shiplag.reports.revenue import flagged_revenue
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import Warehouse


def fit_segment_trends(sales: DataFrame, segment_col: str) -> DataFrame:
    """Compute a linear trend and late rate per segment from orders or lines with ``revenue``."""
    monthly_totals = sales.groupBy(segment_col, "order_month").agg(
        F.sum("revenue").alias("revenue"), flagged_revenue().alias("flagged_revenue")
    )
    monthly_totals = materialize(monthly_totals, "segment_months").dropna(
        subset="order_month"
    )
    calendar = with_month_index(
        monthly_totals.select("order_month").distinct()
    ).withColumn("months", F.count("*").over(all_months_window()))

    # Closed-form mean and sum of squared deviations of the month indexes 0 to n - 1.
    n = F.col("months")
    mean_index = (n - 1) / 2
    sum_of_squares = n * (n * n - 1) / 12
    sum_of_products = F.sum((F.col("month_index") - mean_index) * F.col("revenue"))
    slope = zero_if_null(F.try_divide(sum_of_products, sum_of_squares))
    return (
        monthly_totals.join(F.broadcast(calendar), "order_month")
        .groupBy(segment_col, "months")
        .agg(
            F.count("*").alias("months_sold"),
            slope.alias("slope"),
            (F.sum("revenue") / n - slope * mean_index).alias("intercept"),
            ratio_of_sums("flagged_revenue", "revenue").alias("late_rate"),
        )
    )


def forecast_by_market(warehouse: Warehouse, horizon: int = HORIZON) -> DataFrame:
    """Forecast monthly revenue and revenue at risk for each destination market."""
    validate_horizon(horizon)
    future_indexes = F.sequence(F.col("months"), F.col("months") + (horizon - 1))
    revenue = trend_at(F.col("month_index"))
    return (
        fit_segment_trends(grains.order_totals(warehouse), "market")
        .withColumn("month_index", F.explode(future_indexes))
        .select(
            "market",
            "month_index",
            revenue.alias("future_revenue"),
            "late_rate",
            (revenue * F.col("late_rate")).alias("future_at_risk"),
        )
    )


def forecast_by_product(warehouse: Warehouse, horizon: int = HORIZON) -> DataFrame:
    """Forecast each product's total revenue and revenue at risk over the horizon."""
    revenue = projected_revenue(horizon)
    return fit_segment_trends(grains.order_lines(warehouse), "product_id").select(
        "product_id",
        "months_sold",
        revenue.alias("projected_revenue"),
        "late_rate",
        (revenue * F.col("late_rate")).alias("projected_at_risk"),
    )
