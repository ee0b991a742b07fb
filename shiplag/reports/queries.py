"""Entry points that run each report with default settings on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.reports import backlog, delivery, estimates, mart, revenue, timing
from shiplag.reports.grains import customer_orders, shipped_orders
from shiplag.sources.feed import read_feed
from shiplag.sources.versions import publish_table
from shiplag.sources.warehouse import open_warehouse


def top_quantity_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance against schedule for the top ten order lines by quantity."""
    warehouse = open_warehouse(spark, data_dir)
    return delivery.top_quantity_items(warehouse, customer_orders(warehouse))


def avg_late_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ratio of actual to scheduled delivery days, as a percentage."""
    return delivery.avg_late_risk_rate(customer_orders(open_warehouse(spark, data_dir)))


def shipping_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total actual and scheduled delivery days per shipping mode."""
    return delivery.shipping_mode_performance(
        customer_orders(open_warehouse(spark, data_dir))
    )


def comparable_shipping_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the shipping modes that have a schedule."""
    return delivery.comparable_shipping_modes(
        shipping_mode_performance(spark, data_dir)
    )


def monthly_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume and the share of orders flagged as late per month."""
    return delivery.monthly_late_risk(shipped_orders(open_warehouse(spark, data_dir)))


def category_region_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay per category and destination region with at least ten orders."""
    warehouse = open_warehouse(spark, data_dir)
    delays = delivery.category_delays(warehouse, shipped_orders(warehouse))
    return delivery.category_region_delay(delays)


def worst_category_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen category-region pairs by average delay."""
    warehouse = open_warehouse(spark, data_dir)
    delays = delivery.category_delays(warehouse, shipped_orders(warehouse))
    return delivery.worst_category_regions(delays)


def late_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of shipments delivered late for each of the four main modes."""
    return delivery.late_rate_by_mode(open_warehouse(spark, data_dir))


def worst_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen products by average delay in each destination market."""
    warehouse = open_warehouse(spark, data_dir)
    return delivery.worst_products_per_market(warehouse, shipped_orders(warehouse))


def retention_after_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by segment and the delivery outcome of the first order."""
    return delivery.retention_after_first_delivery(open_warehouse(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, and the amount and percentage from orders flagged as late."""
    return revenue.revenue_at_risk(
        revenue.total_revenue(open_warehouse(spark, data_dir))
    )


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue at risk per order line."""
    return revenue.line_revenue(open_warehouse(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series of revenue and revenue at risk used to fit the forecast."""
    return revenue.monthly_revenue(
        revenue.revenue_by_month(open_warehouse(spark, data_dir))
    )


def revenue_at_risk_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue at risk by market, region and country, including the grand total."""
    return revenue.revenue_at_risk_by_destination(open_warehouse(spark, data_dir))


def customer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue at risk to show risk concentration."""
    return revenue.customer_risk_ranking(open_warehouse(spark, data_dir))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departments on late orders, revenue at risk, billed amounts and profit."""
    return revenue.department_scorecard(open_warehouse(spark, data_dir))


def profit_by_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profitability by delivery status and customer segment."""
    return revenue.profit_by_delivery_status(open_warehouse(spark, data_dir))


def shipping_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time from order to shipment by mode and region."""
    return timing.shipping_lead_time(open_warehouse(spark, data_dir))


def realistic_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90th percentile delivery time per mode and region."""
    return timing.realistic_schedules(open_warehouse(spark, data_dir))


def daily_shipment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders, overdue orders and overdue revenue per mode and day."""
    return backlog.daily_backlog(open_warehouse(spark, data_dir))


def late_risk_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seasonality of late delivery risk."""
    return timing.late_risk_seasonality(open_warehouse(spark, data_dir))


def late_risk_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between late risk and monthly order volume per shipping mode."""
    return timing.late_risk_volume_correlation(open_warehouse(spark, data_dir))


def order_line_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the denormalised order line mart, partitioned by month."""
    return mart.publish_mart(open_warehouse(spark, data_dir), output_dir)


def approx_category_region_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay per category and region with approximate order counts."""
    return estimates.category_region_delay(open_warehouse(spark, data_dir))


def approx_late_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches, and estimate from them the customers who met a late delivery."""
    sketches = estimates.monthly_customer_sketches(open_warehouse(spark, data_dir))
    return estimates.late_customers(
        publish_table(sketches, output_dir, "customer_sketches")
    )


def approx_order_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order revenue quantiles to show whether large orders are more at risk."""
    return estimates.order_revenue_quantiles(open_warehouse(spark, data_dir))


def approx_late_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and customers that appear in at least 1% of the feed's late-delivery lines."""
    return estimates.late_heavy_hitters(read_feed(spark, data_dir))
