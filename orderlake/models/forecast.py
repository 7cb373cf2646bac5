"""Top-down forecast of daily orders per customer state.

Most states have too few daily orders to model individually. Weekly seasonality and trend are therefore fitted on the
total across states, excluding outliers such as sale days and closures, and allocated by each state's share of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lit,
    median,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from orderlake.functions.times import date_of
from orderlake.models.measure import Measure
from orderlake.plans.gold import StarSchema
from orderlake.sources.scratch import materialize

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 91

_DAYS_PER_WEEK = 7


def daily_orders(star: StarSchema) -> DataFrame:
    """Count ``orders`` per ``customer_state`` and purchase ``day``, dropping rows where either is null."""
    day = date_of("order_purchase_timestamp").alias("day")
    orders = star.orders_with("customer_state").select("customer_state", day)
    return materialize(
        orders.dropna().groupBy("customer_state", "day").agg(count("*").alias("orders"))
    )


def forecast_orders(
    counts: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual daily orders from ``start`` for each state with earlier orders.

    The model is fitted on all history before ``start``, with weights that halve every ``half_life`` days of age.
    """
    history = counts.withColumn("step", datediff("day", lit(start))).filter(
        col("step") < 0
    )
    weight = F.pow(
        0.5, (lit(history.agg(F.max("step")).first()[0] or 0) - col("step")) / half_life
    )
    weighted_orders = F.sum(weight * col("orders"))
    state_totals = history.groupBy("customer_state").agg(
        weighted_orders.alias("state_orders")
    )
    state_share = try_divide("state_orders", history.agg(weighted_orders).scalar())

    step = col("step")
    total_forecast = col("level") * (1 + col("growth") * (step - col("centre")))
    forecast = (
        state_totals.withColumn(
            "step", explode(sequence(lit(0), lit(horizon_days - 1)))
        )
        .withColumn("weekday", pmod(step, lit(_DAYS_PER_WEEK)))
        .join(_fit_weekday_trends(history, weight), "weekday", "left")
        .select(
            "customer_state",
            date_add(lit(start), step).alias("day"),
            greatest(state_share * total_forecast, lit(0.0)).alias("forecast_orders"),
        )
    )
    return forecast.join(counts, ["customer_state", "day"], "left").select(
        "customer_state",
        col("day").alias("forecast_date"),
        zeroifnull("orders").alias("actual_orders"),
        "forecast_orders",
    )


def evaluate_forecast(counts: DataFrame, forecast: DataFrame, start: date) -> Measure:
    """Compute the sum of squared errors, compared with repeating each state's last week before ``start``."""
    baseline_day = date_add(
        lit(start),
        pmod(datediff("forecast_date", lit(start)), lit(_DAYS_PER_WEEK))
        - _DAYS_PER_WEEK,
    )
    with_baseline = forecast.withColumn("day", baseline_day).join(
        counts, ["customer_state", "day"], "left"
    )

    def sum_squared_errors(prediction: Column) -> Column:
        return F.sum((prediction - col("actual_orders")) ** 2)

    errors = with_baseline.agg(
        sum_squared_errors(col("forecast_orders")),
        sum_squared_errors(zeroifnull("orders")),
    )
    return Measure("Daily orders, summed squared error", *errors.first())


def _ordinary_days(history: DataFrame) -> DataFrame:
    """Return total ``orders`` across states for each non-outlier day, with its ``step`` and ``weekday``.

    Only weeks with orders are zero-filled, so a placeholder date doesn't add decades of empty days. A day is an outlier
    if it differs from the count expected for its week and weekday by over 50% plus three Poisson standard deviations.
    """
    week = floor(col("step") / _DAYS_PER_WEEK).cast("int")
    calendar = history.select(
        explode(
            sequence(
                week * _DAYS_PER_WEEK, week * _DAYS_PER_WEEK + (_DAYS_PER_WEEK - 1)
            )
        ).alias("step")
    ).distinct()
    totals = (
        calendar.join(history, "step", "left")
        .groupBy("step")
        .agg(zeroifnull(F.sum("orders")).alias("orders"))
    )
    days = totals.withColumns(
        {
            "weekday": pmod("step", lit(_DAYS_PER_WEEK)),
            "of_week": median("orders").over(Window.partitionBy(week)) + 1,
        }
    )
    weekday_factor = median(col("orders") / col("of_week")).over(
        Window.partitionBy("weekday")
    )
    expected = col("usual")
    with_expected = days.withColumn("usual", col("of_week") * weekday_factor)
    return with_expected.filter(
        F.abs(col("orders") - expected) <= expected / 2 + 3 * sqrt(expected + 1)
    )


def _fit_weekday_trends(history: DataFrame, weight: Column) -> DataFrame:
    """Fit each weekday's mean order ``level`` at step ``centre``, and a daily ``growth`` rate shared by all weekdays."""

    def mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    orders = col("orders")
    step = col("step").cast("double")
    # Adding 1 to the variance keeps the slope at 0 for a weekday with a single observation.
    slope = (mean(orders * step) - mean(orders) * mean(step)) / (
        mean(step * step) - mean(step) ** 2 + 1
    )
    weekdays = _ordinary_days(history).groupBy("weekday")
    weekdays = weekdays.agg(
        mean(orders).alias("level"), mean(step).alias("centre"), slope.alias("slope")
    )
    growth = zeroifnull(try_divide(F.sum("slope"), F.sum("level"))).alias("growth")
    trends = weekdays.agg(
        collect_list(struct("weekday", "level", "centre")).alias("weekdays"), growth
    )
    return trends.select(inline("weekdays"), "growth")
