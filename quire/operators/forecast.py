"""Hourly traffic: expected requests for the next days, with error bounds.

Expected requests are the recent level times the day's and the hour's usual
share, corrected for each hour of the week as far as it has been seen. Recent
weeks count more. After counting the log, everything works on one row an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = 86_400
_TRUST = 50.0  # requests in an hour of the week that count as much as the usual shares
_Z90 = 1.645  # standard deviations on each side that hold 90% of normal errors


def hourly_requests(logs: DataFrame) -> DataFrame:
    """`(hour, actual)`: requests in every hour, in hours since 1970, from the first to the last day's end."""
    counts = logs.where("time_stamp is not null").groupBy(F.floor(F.col("time_stamp") / 3600).alias("hour")).agg(F.count("*").alias("n"))
    span = counts.agg((F.floor(F.min("hour") / 24) * 24).alias("a"), (F.floor(F.max("hour") / 24) * 24 + 23).alias("b")).where("a is not null")
    return span.select(F.explode(F.sequence("a", "b")).alias("hour")).join(counts, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("actual"))


def _cell(hour: Column | str = "hour") -> tuple[Column, Column]:
    """Day of the week and hour of the day."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.pmod(F.floor(h / 24), F.lit(7)).alias("day"), F.pmod(h, F.lit(24)).alias("clock")


def expected_requests(hourly: DataFrame, start: int, days: int = 14, half_life: float = 28.0) -> DataFrame:
    """`(hour, forecast, lower, upper)` for `days` days from hour `start`, learned from the hours before it.

    A week's weight halves every `half_life` days. Without earlier hours all figures are 0.
    """
    weight = F.pow(F.lit(0.5), (F.lit(start) - F.col("hour")) / (24 * half_life))
    past = hourly.where(F.col("hour") < start).select("*", *_cell(), weight.alias("w"))

    def mean(*by: str) -> DataFrame:
        return past.groupBy(*by).agg((F.sum(F.col("actual") * F.col("w")) / F.sum("w")).alias("_".join(("mean", *by))))

    # At most one row, 7 and 24 rows.
    shares = F.broadcast(mean("day").crossJoin(mean("clock")).crossJoin(mean()))
    plain = F.col("mean_day") * F.col("mean_clock") / F.greatest("mean", F.lit(1e-9))
    usual = shares.select("day", "clock", plain.alias("plain"))
    seen = past.join(usual, ["day", "clock"])
    cells = seen.groupBy("day", "clock", "plain").agg(F.sum("actual").alias("got"), F.sum("plain").alias("due"))
    fitted = cells.select("day", "clock", (F.col("plain") * (F.col("got") + _TRUST) / (F.col("due") + _TRUST)).alias("forecast"))
    # How much wider than pure chance past hours scattered, as a factor of the variance.
    errors = past.join(F.broadcast(fitted), ["day", "clock"]).agg(
        F.greatest(F.avg((F.col("actual") - F.col("forecast")) ** 2 / F.greatest("forecast", F.lit(0.1))), F.lit(0.5)).alias("scatter")
    )
    ahead = hourly.sparkSession.range(start, start + 24 * days).withColumnRenamed("id", "hour").select("hour", *_cell())
    made = ahead.join(F.broadcast(fitted), ["day", "clock"], "left").crossJoin(F.broadcast(errors))
    value = F.coalesce("forecast", F.lit(0.0))
    reach = F.coalesce(_Z90 * F.sqrt(F.col("scatter") * value), F.lit(0.0))
    return made.select("hour", value.alias("forecast"), F.greatest(value - reach, F.lit(0.0)).alias("lower"), (value + reach).alias("upper"))


def traffic_forecast(hourly: DataFrame, days: int = 14) -> DataFrame:
    """`(hour_start, part, actual, forecast, lower, upper)`: the last known days as a test, then the days ahead.

    The last day of the log may be incomplete: it is forecast, never learned from.
    """
    last = hourly.agg(F.max("hour")).first()[0]
    if last is None:
        return expected_requests(hourly, 0, 0).select(F.timestamp_seconds("hour").alias("hour_start"), F.lit("future").alias("part"), F.lit(None).cast("long").alias("actual"), "forecast", "lower", "upper")
    today = last // 24 * 24
    test = expected_requests(hourly, today - 24 * days, days).join(hourly, "hour", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    ahead = expected_requests(hourly, today, days).withColumn("actual", F.lit(None).cast("long"))
    parts = test.withColumn("part", F.lit("test")).unionByName(ahead.withColumn("part", F.lit("future")))
    return parts.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "part", "actual", "forecast", "lower", "upper")


def forecast_error(forecast: DataFrame, hourly: DataFrame, days: int = 14) -> DataFrame:
    """`(mean_squared_error, repeating_last_week, within_bounds)` of the test part."""
    test = forecast.where("part = 'test'").withColumn("hour", F.floor(F.unix_seconds("hour_start") / 3600))
    start = test.agg(F.min("hour").alias("start"))
    # The week before the test, for each hour of the test.
    week = test.crossJoin(F.broadcast(start)).withColumn("then", F.col("start") - 168 + F.pmod(F.col("hour") - F.col("start"), F.lit(168)))
    before = hourly.select(F.col("hour").alias("then"), F.col("actual").alias("repeated"))
    both = week.join(before, "then", "left").fillna(0, ["repeated"])
    return both.agg(
        F.avg((F.col("actual") - F.col("forecast")) ** 2).alias("mean_squared_error"),
        F.avg((F.col("actual") - F.col("repeated")) ** 2).alias("repeating_last_week"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("within_bounds"),
    )
