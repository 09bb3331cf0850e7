"""Intermediate tables in the cluster's shared folder, and sizes for spreading work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import work_dir


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Pass rows to Python in batches of at most `rows`, for this session.

    Texts run from a word to megabytes; Spark's default of 10,000 rows can fill
    an executor's memory several times over on both sides.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `_row`, a number that only rows with equal id and text share, and `_unsure`.

    `_row` is the `doc_id` wherever that names one text. Rows without an id and
    further texts of a repeated id get numbers made from their content, from
    2^62 up, so they come after the others. `_unsure` marks all rows whose id
    is null or repeated.
    """
    content = F.xxhash64("text")
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(content).alias("_first"), F.count("*").alias("n"))
    # Stored first: Spark then knows that they are few.
    repeated = stored(ids.where("n > 1").select("doc_id", "_first"), "repeated-ids")
    other = F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 2) + F.lit(1 << 62)
    named = F.col("doc_id").isNotNull() & (F.col("_first").isNull() | (F.col("_first") == content))
    keyed = docs.join(repeated, "doc_id", "left")
    return keyed.select(*docs.columns, F.when(named, F.col("doc_id")).otherwise(other).alias("_row"), (F.col("doc_id").isNull() | F.col("_first").isNotNull()).alias("_unsure"))
