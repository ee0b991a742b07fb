"""Reports on revenue and profit at risk from late deliveries.

Revenue at risk has two definitions. Totals and breakdowns sum the orders whose risk flag equals 1.
Line-level and monthly reports multiply revenue by the raw flag, so an invalid 2 counts twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.dates import parse_timestamp
from shiplag.functions.numbers import (
    zero_if_null,
    round_half_away,
    round_half_even,
    sum_if,
)
from shiplag.operators.months import with_month_index
from shiplag.operators.numbering import with_running_total
from shiplag.reports import grains
from shiplag.sources.warehouse import Warehouse

DESTINATION_COLUMNS = ("market", "order_region", "order_country")


def line_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue and revenue at risk per order line, with the order timestamp and month."""
    return grains.order_lines(warehouse).select(
        "item_id",
        parse_timestamp("order_date").alias("order_time"),
        "order_month",
        F.col("revenue").alias("order_revenue"),
        "late_delivery_risk",
        _revenue_at_risk().alias("at_risk_revenue"),
    )


def revenue_by_month(warehouse: Warehouse) -> DataFrame:
    """Aggregate line counts and revenue by ``order_month``, with a separate row for undated orders.

    The totals, monthly series and forecast are all derived from this single pass over the orders.
    ``flagged_revenue`` and ``revenue_at_risk`` hold the two definitions of revenue at risk.
    """
    return (
        grains.order_totals(warehouse)
        .groupBy("order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum(_revenue_at_risk()).alias("revenue_at_risk"),
            flagged_revenue().alias("flagged_revenue"),
        )
    )


def total_revenue(warehouse: Warehouse) -> DataFrame:
    """Return total and flagged revenue as a single row, without reading order dates."""
    return grains.order_totals(warehouse).agg(
        F.sum("revenue").alias("total_revenue"),
        flagged_revenue().alias("flagged_revenue"),
    )


def revenue_at_risk(totals_df: DataFrame) -> DataFrame:
    """Return total revenue and the amount and percentage at risk from overall or monthly totals."""
    return totals_df.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("flagged_revenue").alias("revenue_at_risk"),
        percent_at_risk().alias("pct_at_risk"),
    )


def monthly_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add a month index to the output of ``revenue_by_month`` and drop the undated row."""
    return (
        with_month_index(monthly_df)
        .dropna(subset="month_index")
        .select("order_month", "total_revenue", "revenue_at_risk", "month_index")
    )


def revenue_at_risk_by_destination(warehouse: Warehouse) -> DataFrame:
    """Roll up revenue at risk: total (``depth`` 0), market (1), region (2) and country (3)."""
    country_totals = (
        grains.order_totals(warehouse)
        .groupBy(*DESTINATION_COLUMNS)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
            flagged_revenue().alias("revenue_at_risk"),
        )
    )
    measures = ("order_count", "total_revenue", "revenue_at_risk")
    depth = (len(DESTINATION_COLUMNS) - F.bit_count(F.grouping_id())).cast("bigint")
    return (
        country_totals.rollup(*DESTINATION_COLUMNS)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .select("depth", *DESTINATION_COLUMNS, *measures)
        .withColumn("share_at_risk", F.try_divide("revenue_at_risk", "total_revenue"))
    )


def customer_risk_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank customers by revenue at risk and add the cumulative share of the total at each rank."""
    customer_totals = (
        grains.order_totals(warehouse)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(grains.is_flagged_late()).alias("late_order_count"),
            _round_currency(F.sum("revenue")).alias("total_revenue"),
            _round_currency(flagged_revenue()).alias("revenue_at_risk"),
        )
    )
    segments = grains.customer_profiles(warehouse).select("customer_id", "segment")
    customers = segments.join(customer_totals, "customer_id")
    # Decimal sums are exact, so the share never decreases and ends at 1 under any partitioning.
    decimal_df = customers.withColumn(
        "exact_risk", F.col("revenue_at_risk").try_cast("decimal(38,2)")
    )
    ranked = with_running_total(
        decimal_df, [F.desc("revenue_at_risk"), "customer_id"], "exact_risk"
    )
    share = F.try_divide(
        F.col("running_total").cast("double"), F.col("grand_total").cast("double")
    )
    return ranked.select(*customers.columns, "place", share.alias("cumulative_share"))


def department_scorecard(warehouse: Warehouse) -> DataFrame:
    """Summarise orders, late orders, revenue, billings after discounts and profit by department."""
    order_department_totals = (
        grains.priced_items(warehouse)
        .groupBy("order_id", "department_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("order_item_total").alias("billed"),
            F.sum("item_profit").alias("profit"),
        )
    )
    department_metrics = (
        order_department_totals.join(grains.shipped_orders(warehouse), "order_id")
        .groupBy("department_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_if(grains.is_flagged_late()).alias("late_order_count"),
            _round_currency(F.sum("revenue")).alias("revenue"),
            _round_currency(flagged_revenue()).alias("revenue_at_risk"),
            _round_currency(F.sum("billed")).alias("billed"),
            _round_currency(F.sum("profit")).alias("profit"),
        )
    )
    departments = warehouse.departments.withColumnRenamed("id", "department_id")
    return departments.join(department_metrics, "department_id", "left").withColumns(
        {name: zero_if_null(name) for name in department_metrics.columns[1:]}
    )


def profit_by_delivery_status(warehouse: Warehouse) -> DataFrame:
    """Aggregate order profit and loss by customer segment and delivery status."""
    profit = F.col("profit_per_order")
    return (
        grains.customer_orders(warehouse)
        .groupBy("segment", "delivery_status")
        .agg(
            F.count("*").alias("order_count"),
            F.count(profit).alias("orders_with_profit"),
            F.count_if(profit < 0).alias("loss_orders"),
            _round_currency(F.sum(profit)).alias("total_profit"),
            _round_currency(sum_if(profit < 0, profit)).alias("total_loss"),
        )
    )


def flagged_revenue() -> Column:
    """Return an aggregate expression that sums revenue where the risk flag equals 1."""
    return sum_if(grains.is_flagged_late(), F.col("revenue"))


def percent_at_risk() -> Column:
    """Aggregate ``revenue_by_month`` into the percentage of revenue flagged, to two decimals."""
    return round_half_even(
        F.try_divide(F.sum("flagged_revenue"), F.sum("total_revenue")) * 100, 2
    )


def _revenue_at_risk() -> Column:
    return F.col("revenue") * F.col("late_delivery_risk")


def _round_currency(amount: Column) -> Column:
    return round_half_away(zero_if_null(amount), 2)
