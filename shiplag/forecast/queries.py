"""Twelve-month forecast queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.forecast import segments, trend
from shiplag.load.purge import find_incomplete_months
from shiplag.reports.revenue import revenue_by_month
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import open_warehouse


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the revenue trend, goodness of fit and next year's projected revenue at risk."""
    return trend.summarise(revenue_by_month(open_warehouse(spark, data_dir)))


def forecast_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue and revenue at risk for each of the next twelve months."""
    return trend.forecast_months(revenue_by_month(open_warehouse(spark, data_dir)))


def forecast_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue at risk for each destination market."""
    return segments.forecast_by_market(open_warehouse(spark, data_dir))


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's revenue at risk for each product with sales."""
    return segments.forecast_by_product(open_warehouse(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast from each historical month against actuals."""
    return trend.backtest(revenue_by_month(open_warehouse(spark, data_dir)))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest error metrics for horizons of one to twelve months."""
    return trend.errors_by_horizon(forecast_backtest(spark, data_dir))


def forecast_purge_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and its forecast with and without incomplete months."""
    warehouse = open_warehouse(spark, data_dir)
    monthly_totals, incomplete_months = run_concurrently(
        spark,
        lambda: materialize(revenue_by_month(warehouse), "revenue_by_month"),
        lambda: find_incomplete_months(warehouse),
    )
    return trend.purge_effect(monthly_totals, incomplete_months)
