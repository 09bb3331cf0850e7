"""Bursts of requests: many by one user within a short time.

Whether a request belongs to a burst shows within `width` seconds around it.
So each user's requests are cut into slots that also see their neighbours'
edges; only the few pieces of bursts that are left meet for each user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import signed_in_user

SLOT = 3600.0  # seconds; longer than any sensible burst width


def request_times(logs: DataFrame) -> DataFrame:
    """`(user_id, time_stamp, seq)` of signed-in users' requests."""
    return logs.select(signed_in_user("user_id").alias("user_id"), "time_stamp", "seq").where("user_id is not null and time_stamp is not null")


def request_bursts(times: DataFrame, least: int = 3, width: float = 60.0) -> DataFrame:
    """`(user_id, started, ended, requests)` of all bursts.

    Any `least` consecutive requests of a user, by time and `seq`, that lie at
    most `width` seconds apart form a burst; bursts that share a request are one.
    """
    if least < 2 or not 0 <= width <= SLOT:
        raise ValueError(f"a burst needs two requests or more and a width of 0 to {SLOT} seconds")
    at = F.col("time_stamp")
    own = F.floor(at / SLOT)
    seen = F.array_distinct(F.array(F.floor((at - width) / SLOT), own, F.floor((at + width) / SLOT)))
    spread = times.select("*", own.alias("own"), F.explode(seen).alias("slot"))
    order = Window.partitionBy("user_id", "slot").orderBy("time_stamp", "seq")
    placed = spread.select("*", *(F.lag("time_stamp", -i).over(order).alias(f"t{i}") for i in range(1 - least, least)))

    def close(first: int) -> Column:
        """Whether the requests from `first` places on, `least` of them, are a burst."""
        return F.coalesce(F.col(f"t{first + least - 1}") - F.col(f"t{first}") <= width, F.lit(False))

    inside = F.greatest(*(close(i) for i in range(1 - least, 1)), F.lit(False))
    goes_on = F.greatest(*(close(i) for i in range(1 - least, 0)), F.lit(False))
    kept = placed.select("user_id", "time_stamp", "seq", "own", "slot", inside.alias("inside"), (~goes_on).cast("int").alias("begins")).where("own = slot and inside")
    pieces = kept.withColumn("piece", F.sum("begins").over(order)).groupBy("user_id", "slot", "piece").agg(
        F.max("begins").alias("begins"), F.min("time_stamp").alias("started"), F.max("time_stamp").alias("ended"), F.count("*").alias("requests")
    )
    numbered = pieces.withColumn("burst", F.sum("begins").over(Window.partitionBy("user_id").orderBy("slot", "piece")))
    return numbered.groupBy("user_id", "burst").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests")).drop("burst")
