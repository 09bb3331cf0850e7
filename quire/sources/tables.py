"""Declared schemas and table access for the stored tables.

Tables live as Parquet under one base path (any Hadoop URI), one
`<name>.parquet` per table. Readers never infer types: `asin` stays text so
leading zeros survive, and `salesRank` stays a map.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RELATED_LISTS = ("also_bought", "also_viewed", "buy_after_viewing", "bought_together")

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

RELATED_SCHEMA = T.StructType(
    [T.StructField(n, T.ArrayType(T.StringType())) for n in RELATED_LISTS]
)

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
        T.StructField("related", RELATED_SCHEMA),
        T.StructField("seq", T.LongType()),
    ]
)

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time_stamp", T.DoubleType()),
        T.StructField("query_type", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("isadmin", T.BooleanType()),
    ]
)

BOOKINFO_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
    ]
)

REVIEW_SUBMISSIONS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [
        T.StructField(n, T.StringType())
        for n in (
            "asin",
            "overall",
            "reviewText",
            "helpful",
            "reviewerID",
            "reviewerName",
            "summary",
            "unixReviewTime",
        )
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table from a base path."""
    return spark.read.parquet(table_path(base, name))


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame checkpoints go to the configured shared folder.

    Uses `spark.checkpoint.dir`; raises when it is not set, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    The shared folder comes from `spark.checkpoint.dir`; it must be set, since
    a machine-local temporary folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return f"{root.rstrip('/')}/quire/{name}-{uuid.uuid4().hex}"
