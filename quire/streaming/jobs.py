"""Incremental versions of the log and review jobs with Structured Streaming.

Sources are folders of Parquet files that land over time. Every job keeps
its progress in a checkpoint folder, so a stopped job restarted with the
same checkpoint neither loses nor double-counts an event.

Late events are never dropped (the site never discarded one), so there is
no watermark and aggregation state holds one entry per key: days, the 168
heat-map cells, books, or (user, book) pairs.

Aggregates run in update mode. Each micro-batch's changed rows are written
to their own `updates/batch=<id>` folder with overwrite, so replaying a batch
after a failure rewrites the same folder. The current result is the latest
row of each key across batches (`latest_state`). After each run the state is
compacted into `snapshots/upto=<id>`; later reads take the newest snapshot
plus only the batches after it (partition pruning), so reading the result
does not slow down as batches accumulate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quire.functions import event_ts, signed_in_user, utc_hour, utc_weekday
from quire.operators import bursts
from quire.operators import traffic as tr
from quire.operators import updates as up
from quire.sources.tables import REQUEST_LOG_SCHEMA, REVIEW_SUBMISSIONS_SCHEMA, REVIEWS_SCHEMA


def read_stream(
    spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = 1
) -> DataFrame:
    """A streaming frame over Parquet files landing in a folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    return write


def run_updates(
    agg: DataFrame,
    out_dir: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = True,
):
    """Run an aggregating stream in update mode, landing each batch's changes.

    With `available_now`, processes what has landed (in several micro-batches),
    compacts the state into a snapshot and returns; otherwise returns the
    running query.
    """
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        compact_state(agg.sparkSession, out_dir, keys)
        return q
    return writer.start()


def _newest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    try:
        snaps = spark.read.parquet(f"{out_dir}/snapshots")
    except AnalysisException:
        return None
    return snaps.agg(F.max("upto")).first()[0]


def latest_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest row of each key: the newest snapshot plus the batches after it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    upto = _newest_snapshot(spark, out_dir)
    if upto is not None:
        snapshot = (
            spark.read.parquet(f"{out_dir}/snapshots")
            .where(F.col("upto") == upto)
            .withColumnRenamed("upto", "batch")
        )
        updates = snapshot.unionByName(updates.where(F.col("batch") > upto))
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


def compact_state(spark: SparkSession, out_dir: str, keys: list[str]) -> None:
    """Store the current state as a snapshot up to the newest landed batch.

    Writing the same snapshot again (after a failure) rewrites its folder
    with the same rows; no earlier file is removed.
    """
    newest = spark.read.parquet(f"{out_dir}/updates").agg(F.max("batch")).first()[0]
    if newest is None or newest == _newest_snapshot(spark, out_dir):
        return
    latest_state(spark, out_dir, keys).write.mode("overwrite").parquet(
        f"{out_dir}/snapshots/upto={newest}"
    )


def _log_events(spark: SparkSession, landing_dir: str, max_files: int) -> DataFrame:
    raw = read_stream(spark, landing_dir, REQUEST_LOG_SCHEMA, max_files)
    return raw.withColumn("ts", event_ts("time_stamp"))


def stream_log_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Continuously append typed log rows to a date-partitioned Parquet table.

    The file sink records committed files in its own log, so a restart
    never writes a batch twice. Returns the table as read back.
    """
    typed = tr.typed_log(read_stream(spark, landing_dir, REQUEST_LOG_SCHEMA, max_files))
    q = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .option("path", table_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(table_dir).select(
        "seq", "ts", "date", "query_type", "query", "response", "user_id", "is_admin"
    )


def stream_daily_traffic(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Events per day in one-day tumbling windows; returns the current counts."""
    events = _log_events(spark, landing_dir, max_files)
    agg = events.groupBy(F.window("ts", "1 day")).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.col("window.start").alias("window_start"), "cnt"
    )
    run_updates(agg, out_dir, checkpoint, ["window_start"])
    return latest_state(spark, out_dir, ["window_start"])


def stream_heatmap(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Weekday-by-hour event counts (at most 168 keys of state)."""
    events = _log_events(spark, landing_dir, max_files)
    agg = events.groupBy(
        utc_weekday("time_stamp").alias("day"), utc_hour("time_stamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("value"))
    run_updates(agg, out_dir, checkpoint, ["day", "hour"])
    return latest_state(spark, out_dir, ["day", "hour"])


def _view_counts_stream(spark, landing_dir, max_files, prefix, per_user):
    events = read_stream(spark, landing_dir, REQUEST_LOG_SCHEMA, max_files)
    return tr.view_counts(events, prefix, per_user=per_user)


def stream_top_viewed(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    k: int = 5,
    prefix: str = "B",
    max_files: int = 1,
) -> DataFrame:
    """The k most-viewed ids, ties to the id seen first; one state key per book."""
    counts_stream = _view_counts_stream(spark, landing_dir, max_files, prefix, False)
    run_updates(counts_stream, out_dir, checkpoint, ["asin"])
    counts = latest_state(spark, out_dir, ["asin"])
    order = [F.desc("views"), F.asc("first_seq")]
    top = counts.orderBy(*order).limit(k)
    # At most k rows: numbering them in one window partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "asin", "views"
    )


def stream_top_viewed_per_user(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    k: int = 5,
    prefix: str = "B",
    max_files: int = 1,
) -> DataFrame:
    """Each signed-in user's k most-viewed books; one state key per (user, book)."""
    counts_stream = _view_counts_stream(spark, landing_dir, max_files, prefix, True)
    run_updates(counts_stream, out_dir, checkpoint, ["user_id", "asin"])
    counts = latest_state(spark, out_dir, ["user_id", "asin"])
    w = Window.partitionBy("user_id").orderBy(F.desc("views"), F.asc("first_seq"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "asin", "views")
    )


def stream_book_rating(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Review count and two-place mean rating per book, maintained incrementally.

    The state keeps the count, rating sum and rating count, so the mean is
    exact however the reviews are split into batches.
    """
    reviews = read_stream(spark, landing_dir, REVIEWS_SCHEMA, max_files)
    agg = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("overall").alias("rating_sum"),
        F.count("overall").alias("rating_n"),
    )
    run_updates(agg, out_dir, checkpoint, ["asin"])
    state = latest_state(spark, out_dir, ["asin"])
    mean = F.try_divide(F.col("rating_sum"), F.col("rating_n")).cast("double")
    return state.select(
        "asin", "review_count", (F.rint(mean * 100.0) / 100.0).alias("rating")
    )


def stream_review_append(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    out_dir: str,
    checkpoint: str,
    run_date=None,
    max_files: int = 1,
) -> DataFrame:
    """Validate submitted reviews batch by batch and append them to the review table at `table`.

    Submissions must land in seq order, and nothing else may add to the table
    while the stream is in use. Each batch numbers its accepted rows after the
    stored maximum idx and every earlier batch's accepted rows. Outcomes and a
    one-row high-water mark go to `batch=<id>` folders, which a replayed batch
    rewrites; it appends its reviews only if the table doesn't hold them yet.
    Returns all outcomes so far.
    """
    subs = read_stream(spark, landing_dir, REVIEW_SUBMISSIONS_SCHEMA, max_files)
    marks = f"{out_dir}/marks"
    try:
        spark.read.parquet(marks)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        start = spark.read.parquet(table).agg(F.coalesce(F.max("idx"), F.lit(0)).cast("bigint").alias("high"))
        start.write.parquet(f"{marks}/batch=-1")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        last = s.read.parquet(marks).where(F.col("batch") < batch_id).agg(F.max("high")).first()[0]
        base = s.range(1).select(F.lit(last).cast("bigint").alias("_base"))
        day = run_date if run_date is not None else s.range(1).select(F.current_date()).first()[0]
        result, new_rows = up.review_submission(batch, None, day, base=base)
        stored = f"{out_dir}/outcome/batch={batch_id}"
        result.write.mode("overwrite").parquet(stored)
        s.read.parquet(stored).agg(F.coalesce(F.max("idx"), F.lit(last)).cast("bigint").alias("high")).write.mode(
            "overwrite"
        ).parquet(f"{marks}/batch={batch_id}")
        if s.read.parquet(table).where(F.col("idx") > last).isEmpty():
            new_rows.write.mode("append").parquet(table)

    q = (
        subs.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/outcome").drop("batch")


def stream_request_bursts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, least: int = 3, width: float = 60.0, max_files: int = 1
) -> DataFrame:
    """Alerts for users who send `least` requests or more within `width` seconds; returns all bursts so far.

    Late requests can complete or join bursts at any time, so the requests' times
    are kept in a table by day, not in memory. Each micro-batch compares the
    hours around its own requests with and without them, and writes the bursts
    that are new or longer to `alerts/batch=<id>`. Both folders of a replayed
    batch are written anew, so nothing is lost or counted twice.
    """
    requests = f"{out_dir}/requests"

    def known() -> DataFrame:
        return spark.read.schema("user_id string, time_stamp double, seq long, hour long, batch long, day long").parquet(requests)

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.col("time_stamp") / bursts.SLOT)
        times = bursts.request_times(batch).withColumn("hour", hour).withColumn("day", F.floor(hour / 24))
        times.write.mode("overwrite").partitionBy("day").parquet(f"{requests}/batch={batch_id}")
        so_far = known().where(F.col("batch") <= batch_id)
        touched = so_far.where(F.col("batch") == batch_id).select("user_id", F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"))
        touched = touched.select("user_id", "hour", F.floor(F.col("hour") / 24).alias("day")).distinct()
        near = so_far.join(touched, ["user_id", "hour", "day"], "left_semi")
        after, before = (bursts.request_bursts(x.select("user_id", "time_stamp", "seq"), least, width) for x in (near, near.where(F.col("batch") < batch_id)))
        after.join(before, after.columns, "left_anti").write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    stream = read_stream(spark, landing_dir, REQUEST_LOG_SCHEMA, max_files)
    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return bursts.request_bursts(known().select("user_id", "time_stamp", "seq"), least, width)
