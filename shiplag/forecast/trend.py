"""The overall revenue trend and its projection.

A linear trend is fitted to total monthly revenue and multiplied by the fraction of revenue flagged
as late to estimate revenue at risk. All results derive from ``revenue_by_month``, which has one
row per month, so the orders are scanned once regardless of how many metrics are computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.numbers import ratio_of_sums, round_half_even, sums_are_close
from shiplag.operators.frames import union_with_label
from shiplag.operators.months import all_months_window, with_month_index
from shiplag.reports.revenue import monthly_revenue, percent_at_risk

HORIZON = 12


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` unless the horizon is at least one month."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}.")


def trend_at(month_index: Column) -> Column:
    """Evaluate the trend from the ``slope`` and ``intercept`` columns; it may be negative."""
    return F.col("intercept") + F.col("slope") * month_index


def projected_revenue(horizon: int) -> Column:
    """Sum the trend over the ``horizon`` months that follow the ``months`` of history."""
    validate_horizon(horizon)
    return trend_at(F.col("months") + (horizon - 1) / 2) * horizon


def fit_trend(monthly_totals: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit, R-squared, late rate and historical series.

    A single month gives a zero slope and null R-squared. Undated revenue counts towards the late
    rate but not the fit. The rate comes from the published percentage, so it is already rounded.
    """
    index = F.col("month_index")
    revenue = F.when(index.isNotNull(), F.col("total_revenue"))
    num_months = F.count(index)
    is_flat = sums_are_close(F.max(revenue), F.min(revenue))
    observation = F.when(
        index.isNotNull(), F.struct(index, "order_month", "revenue_at_risk")
    )
    return with_month_index(monthly_totals).agg(
        num_months.alias("months"),
        F.when(num_months == 1, 0.0)
        .otherwise(F.regr_slope(revenue, index))
        .alias("slope"),
        F.coalesce(F.regr_intercept(revenue, index), F.avg(revenue)).alias("intercept"),
        F.when(
            num_months > 1, F.when(is_flat, 1.0).otherwise(F.regr_r2(revenue, index))
        ).alias("r2"),
        F.sum("total_revenue").alias("total_revenue"),
        percent_at_risk().alias("pct_at_risk"),
        (percent_at_risk() / 100).alias("late_rate"),
        F.sort_array(F.collect_list(observation)).alias("history"),
    )


def trend_series(monthly_totals: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return historical actuals and fitted values followed by the forecast, as one time series."""
    validate_horizon(horizon)
    index = F.col("month_index")
    num_months = F.col("months")
    actual = F.get("history", index.cast("int"))
    indexes = F.sequence(F.lit(0), num_months + (horizon - 1))
    return (
        fit_trend(monthly_totals)
        .where(num_months > 0)
        .withColumn("month_index", F.explode(indexes))
        .select(
            index,
            actual["order_month"].alias("order_month"),
            actual["revenue_at_risk"].alias("revenue_at_risk"),
            trend_at(index).alias("trend_revenue"),
            (trend_at(index) * F.col("late_rate")).alias("trend_at_risk"),
            (index >= num_months).alias("is_forecast"),
        )
    )


def forecast_months(monthly_totals: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast revenue and revenue at risk for each of the next ``horizon`` months."""
    return (
        trend_series(monthly_totals, horizon)
        .where("is_forecast")
        .select(
            "month_index",
            F.col("trend_revenue").alias("future_revenue"),
            F.col("trend_at_risk").alias("future_at_risk"),
        )
    )


def summarise(monthly_totals: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return a one-row summary of the trend, goodness of fit and projected revenue at risk."""
    formatted_amount = F.format_number(
        round_half_even(F.col("projected_at_risk"), 0), 0
    )
    return _project_revenue(monthly_totals, horizon).select(
        "months",
        "slope",
        "intercept",
        "r2",
        "late_rate",
        "projected_revenue",
        "projected_at_risk",
        F.concat(F.lit("$"), formatted_amount).alias("projected_label"),
    )


def purge_effect(
    monthly_totals: DataFrame, purged_months: list[str], horizon: int = HORIZON
) -> DataFrame:
    """Compare revenue and forecast with (``stored``) and without (``purged``) the given months.

    A purge removes whole months, so filtering the monthly totals is equivalent to purging tables.
    """
    month = F.col("order_month")
    scenarios = {
        "stored": monthly_totals,
        "purged": monthly_totals.where(month.isNull() | ~month.isin(purged_months)),
    }
    projections = {
        basis: _project_revenue(totals, horizon) for basis, totals in scenarios.items()
    }
    return union_with_label(projections, "basis").select(
        "basis",
        "total_revenue",
        "pct_at_risk",
        "months",
        "slope",
        "r2",
        "projected_at_risk",
    )


def backtest(monthly_totals: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Run a rolling-origin backtest, returning each forecast alongside its actual value.

    An expanding window refits the trend and late rate each month using only data up to that month.
    """
    validate_horizon(horizon)
    month_window = all_months_window().orderBy("month_index")
    expanding_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    target = F.struct("month_index", "order_month", "revenue_at_risk")
    late_rate = F.try_divide(
        F.sum("revenue_at_risk").over(expanding_window),
        F.sum("total_revenue").over(expanding_window),
    )
    trends = monthly_revenue(monthly_totals).select(
        (F.col("month_index") + 1).alias("history_months"),
        F.regr_slope("total_revenue", "month_index")
        .over(expanding_window)
        .alias("slope"),
        F.regr_intercept("total_revenue", "month_index")
        .over(expanding_window)
        .alias("intercept"),
        late_rate.alias("late_rate"),
        F.collect_list(target)
        .over(month_window.rowsBetween(1, horizon))
        .alias("targets"),
    )
    forecasts = trends.where(F.col("history_months") >= 2).select(
        "*", F.inline("targets")
    )
    return forecasts.select(
        "history_months",
        (F.col("month_index") - F.col("history_months") + 1).alias("horizon"),
        "order_month",
        (trend_at(F.col("month_index")) * F.col("late_rate")).alias("forecast_at_risk"),
        F.col("revenue_at_risk").alias("actual_at_risk"),
    )


def errors_by_horizon(backtest_results: DataFrame) -> DataFrame:
    """Aggregate the forecast errors from ``backtest`` by horizon.

    ``bias`` is positive when the forecasts were too high. ``relative_error`` is the sum of
    absolute errors divided by the sum of actuals.
    """
    error = F.col("forecast_at_risk") - F.col("actual_at_risk")
    return backtest_results.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        ratio_of_sums(F.abs(error), "actual_at_risk").alias("relative_error"),
    )


def _project_revenue(monthly_totals: DataFrame, horizon: int) -> DataFrame:
    revenue = projected_revenue(horizon)
    return fit_trend(monthly_totals).withColumns(
        {
            "projected_revenue": revenue,
            "projected_at_risk": revenue * F.col("late_rate"),
        }
    )
