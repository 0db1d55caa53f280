"""Demand forecast: completed orders per country and day.

Files arrive late, so recent days look weaker than they were.  The model is a
Poisson regression whose exposure is the share of a day's orders reported by
now.  A half-reported day therefore counts as half an observation of a full
day, and not as a full one of a weak day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import normalize_status, parse_iso_date
from orderlens.functions.text import strip_white_space
from orderlens.functions.time import utc_date
from orderlens.operators.dedupe import latest_per_key
from orderlens.plans.audits import ORDER_VERSION_ORDER, with_arrival
from orderlens.sources.tables import materialize

FORECAST_SCHEMA = "country STRING, day DATE, expected_orders DOUBLE"
# Orders without a two-letter country code are forecast together under this one.
NO_COUNTRY = "ZZ"
_WEEKDAYS = {"monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5, "friday": 6, "saturday": 7}
_CALENDAR = (*_WEEKDAYS, "trend", "year_sin", "year_cos", "half_sin", "half_cos", "sale")


def completed_demand(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every order that was ever reported completed: ``country``, its ``day`` and the day it was first ``reported``.

    An order refunded later was demand all the same.
    """
    lines = raw_orders.where(F.col("order_id").isNotNull() & (normalize_status(F.col("status")) == "completed"))
    first = latest_per_key(with_arrival(lines, ledger), "order_id", order=ORDER_VERSION_ORDER, pick="min",
                           payload=("country_code", "order_date", "arrived_at"))
    code = F.upper(strip_white_space(F.col("country_code")))
    return first.select(
        F.when(code.rlike(r"^[A-Z]{2}\z"), code).otherwise(NO_COUNTRY).alias("country"),
        parse_iso_date(F.col("order_date")).alias("day"), utc_date(F.col("arrived_at")).alias("reported"),
    ).where(F.col("day").isNotNull())


def reported_shares(counts: DataFrame, today: dt.date, days: int) -> DataFrame:
    """Per ``age`` in days, the ``share`` of a day's orders that is reported by then.

    ``counts`` has ``day``, ``delay`` and ``orders``.  A delay can be seen only on
    days at least that old, so each delay is compared with the orders that such
    days had by then; the product of what was not new gives the share.
    """
    age = F.date_diff(F.lit(today), "day")
    steps = counts.select("orders", F.inline(F.array(
        F.struct(F.col("delay").alias("age"), F.lit(1).alias("new"), F.lit(0).alias("gone")),
        F.struct((age + 1).alias("age"), F.lit(0).alias("new"), F.lit(1).alias("gone")))))
    sums = steps.groupBy("age").agg(F.sum(F.col("orders") * F.col("new")).alias("new"), F.sum(F.col("orders") * F.col("gone")).alias("gone"))
    ages = counts.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("age"))
    # One row per day of history, so one task is enough.
    by_age = Window.orderBy("age")
    known = ages.join(sums, "age", "left").fillna(0)
    seen = F.sum(F.col("new") - F.col("gone")).over(by_age)
    # One more order seen keeps a thin day from ruling out all earlier reports.
    kept = known.select("age", F.log(1 - F.col("new") / (seen + 1)).alias("kept"))
    later = by_age.rowsBetween(1, Window.unboundedFollowing)
    return kept.select("age", F.exp(F.coalesce(F.sum("kept").over(later), F.lit(0.0))).alias("share"))


def _with_calendar(days: DataFrame, today: dt.date) -> DataFrame:
    def wave(function, times: int) -> Column:
        return function(F.dayofyear("day") * F.lit(times * 2 * 3.141592653589793 / 365.25))

    # The Friday after the fourth Thursday of November, when many shops hold their largest sale.
    sale = (F.month("day") == 11) & (F.dayofweek("day") == 6) & F.dayofmonth("day").between(23, 29)
    return days.withColumns({
        **{name: (F.dayofweek("day") == number).cast("double") for name, number in _WEEKDAYS.items()},
        "trend": F.date_diff("day", F.lit(today)) / 365.25, "sale": sale.cast("double"),
        "year_sin": wave(F.sin, 1), "year_cos": wave(F.cos, 1), "half_sin": wave(F.sin, 2), "half_cos": wave(F.cos, 2)})


def demand_forecast(raw_orders: DataFrame, ledger: DataFrame, days: int = 28, history_days: int = 730) -> DataFrame:
    """Expected completed orders per country for each of the ``days`` after the newest file's arrival.

    Learned from the last ``history_days``.  Countries without an order in that
    time are not forecast.
    """
    spark = raw_orders.sparkSession
    today = ledger.where("kind = 'orders'").agg(F.max(utc_date(F.col("arrived_at")))).first()[0]
    nothing = spark.createDataFrame([], FORECAST_SCHEMA)
    if today is None:
        return nothing
    start = today - dt.timedelta(days=history_days)
    counts = materialize(
        completed_demand(raw_orders, ledger).where(F.col("day").between(F.lit(start), F.lit(today)))
        .groupBy("country", "day", F.greatest(F.date_diff("reported", "day"), F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("orders")))
    first = counts.agg(F.min("day")).first()[0]
    if first is None:
        return nothing
    countries = counts.select("country").distinct()

    def every_day(begin: dt.date, end: dt.date) -> DataFrame:
        return countries.select("country", F.explode(F.sequence(F.lit(begin), F.lit(end))).alias("day"))

    daily = counts.groupBy("country", "day").agg(F.sum("orders").cast("double").alias("orders"))
    known = every_day(first, today).join(daily, ["country", "day"], "left").fillna(0.0, "orders") \
        .withColumn("age", F.date_diff(F.lit(today), "day")).join(reported_shares(counts, today, history_days), "age") \
        .withColumn("exposure", F.log("share"))
    coming = every_day(today + dt.timedelta(days=1), today + dt.timedelta(days=days)).withColumn("exposure", F.lit(0.0))
    # A single country needs no column to tell it apart.
    several = ["country"] if countries.count() > 1 else []
    features = RFormula(formula="orders ~ " + " + ".join([*several, *_CALENDAR]), featuresCol="features", labelCol="label")
    observed = materialize(_with_calendar(known, today))
    encoder = features.fit(observed)
    model = GeneralizedLinearRegression(family="poisson", link="log", offsetCol="exposure", regParam=1e-6, maxIter=50) \
        .fit(encoder.transform(observed))
    return model.transform(encoder.transform(_with_calendar(coming, today))) \
        .select("country", "day", F.col("prediction").alias("expected_orders"))


def forecast_errors(raw_orders: DataFrame, ledger: DataFrame, as_of: dt.datetime, days: int = 28) -> DataFrame:
    """How far a forecast made at ``as_of`` was off per country and day, as root mean square.

    An expected count is the one with the least squared error; the least
    absolute error for rare orders would be to expect none.  Returns one row: ``forecast_error``, and ``last_week_error`` for repeating
    the last whole week as it was known then.  Both are held against the orders known now.
    """
    then = ledger.where(F.col("arrived_at") <= F.lit(as_of))
    forecast = demand_forecast(raw_orders, then, days)
    daily = completed_demand(raw_orders, ledger).groupBy("country", "day").agg(F.count(F.lit(1)).alias("actual"))
    known = completed_demand(raw_orders, then).groupBy("country", "day").agg(F.count(F.lit(1)).alias("known"))
    begin = forecast.agg(F.min("day")).first()[0]
    # The newest day is left out, as its files are still arriving.
    back = F.pmod(F.date_diff("day", F.lit(begin)) + 1, F.lit(7)) - 8
    compared = forecast.withColumn("before", F.date_add(F.lit(begin), back)) \
        .join(daily, ["country", "day"], "left") \
        .join(known.withColumnRenamed("day", "before"), ["country", "before"], "left").fillna(0, ["actual", "known"])
    return compared.agg(F.sqrt(F.avg((F.col("expected_orders") - F.col("actual")) ** 2)).alias("forecast_error"),
                        F.sqrt(F.avg((F.col("known") - F.col("actual")) ** 2)).alias("last_week_error"))
