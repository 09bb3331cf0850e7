"""File readers and writers: review CSV exports, JSON catalogue records,
the scraped bookinfo file, TF-IDF and heat-map exports, and stored tables.

CSV is read with doubled quotes as the escape and `multiLine`, so quoted
commas, quotes, CR and LF survive. A multi-line CSV file cannot be split
between tasks, so large exports should be converted to Parquet once
(`load_reviews_csv` writes such a table) and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.tables import BOOKINFO_SCHEMA, BOOKS_SCHEMA, REVIEWS_SCHEMA, work_dir

# Options that make Spark's CSV writer keep values exactly: doubled quotes,
# no trimming, LF line ends.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

ROWS_PER_FILE = 100_000

CORRUPT_COLUMN = "_corrupt_record"


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write CSV that `read_reviews_csv` and `scan_reviews_lenient` read back exactly.

    One task reads a whole file, so large tables become several files of at
    most `ROWS_PER_FILE` rows, each with the header.
    """
    df.write.mode(mode).options(header=header, maxRecordsPerFile=ROWS_PER_FILE, **CSV_WRITE_OPTIONS).csv(path)


def _csv_reader(spark: SparkSession):
    return spark.read.options(header=True, escape='"', quote='"', multiLine=True)


def read_reviews_csv(
    spark: SparkSession, path: str, schema: T.StructType = REVIEWS_SCHEMA
) -> DataFrame:
    """Read a review export with declared types; no inference.

    Columns are named by the file's header and then cast to the declared
    type of that name, so `asin` stays text (leading zeros survive) whatever
    the column order. Empty fields read as NULL.
    """
    raw = _csv_reader(spark).csv(path)
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(
        *[
            F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
            for c in raw.columns
        ]
    )


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from a CSV file's header line."""
    return _csv_reader(spark).csv(path).columns


# Stands for NULL when empty strings must stay apart from missing values:
# unquoted empty fields read as this marker, which then reads as NULL,
# while a quoted empty field ("") stays ''.
_NULL_MARKER = "\u0000"


def scan_reviews_lenient(
    spark: SparkSession, path: str, keep_empty_strings: bool = False
) -> DataFrame:
    """All-text scan named by the header, with malformed records flagged.

    Returns every record with one string column per header name plus
    `_corrupt_record`, which holds the raw text of a record with too many or
    too few fields and is NULL otherwise. Store the result (all columns
    selected) before splitting it, so records are judged on every column
    and not only on those a later query keeps; `split_malformed` does this.

    Empty fields read as NULL. With `keep_empty_strings`, only unquoted
    empty fields do, and a quoted "" reads as '' (as `write_csv` writes an
    empty string), so an empty review stays apart from a missing one.
    """
    names = header_columns(spark, path)
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField(CORRUPT_COLUMN, T.StringType())]
    )
    reader = (
        _csv_reader(spark)
        .schema(schema)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)
    )
    if keep_empty_strings:
        reader = reader.options(nullValue=_NULL_MARKER, emptyValue="")
    return reader.csv(path)


def split_malformed(scanned: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Store a lenient scan as Parquet, then return (well-formed rows, malformed records).

    Writing selects every column, so malformedness is decided on whole
    records; both outputs read the stored table.
    """
    spark = scanned.sparkSession
    scanned.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    good = stored.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = stored.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def load_reviews_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load a review export into a typed Parquet table and read it back."""
    read_reviews_csv(spark, path).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def write_books_json(books: DataFrame, path: str) -> None:
    """Catalogue records as JSON lines; NULL fields are omitted."""
    books.write.mode("overwrite").json(path)


def read_books_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue records from JSON lines with the declared nested schema.

    `salesRank` objects read as maps (an empty object stays an empty map);
    absent fields read as NULL.
    """
    return spark.read.schema(BOOKS_SCHEMA).json(path)


def read_log_export(spark: SparkSession, path: str) -> DataFrame:
    """Exported request records from JSON lines, `response` and `user_type` as variants.

    `_corrupt_record` holds the text of lines that are cut off or otherwise
    unreadable; split them off with `split_malformed`.
    """
    schema = (
        "seq bigint, time_stamp double, query_type string, query string, "
        f"response variant, user_id string, user_type variant, {CORRUPT_COLUMN} string"
    )
    return spark.read.schema(schema).options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN).json(path)


def read_bookinfo_csv(spark: SparkSession, path: str) -> DataFrame:
    """The scraped `(asin, title, author)` file: no header, all quoted, CRLF."""
    return (
        spark.read.schema(BOOKINFO_SCHEMA)
        .options(escape='"', quote='"', multiLine=True, lineSep="\r\n")
        .csv(path)
    )


def append_bookinfo_csv(rows: DataFrame, path: str) -> None:
    """Append `(asin, title, author)` rows, every field quoted, CRLF line ends.

    Lines are built here, since the CSV writer would change line breaks inside
    fields.
    """
    quoted = [
        F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
        for c in ("asin", "title", "author")
    ]
    rows.select(F.concat_ws(",", *quoted).alias("value")).write.mode("append").option(
        "lineSep", "\r\n"
    ).text(path)


def export_tfidf_csv(rows: DataFrame, path: str) -> None:
    """Write `(reviewerID, asin, reviewTime, tfidf)` as headerless CSV."""
    write_csv(rows.select("reviewerID", "asin", "reviewTime", "tfidf"), path, header=False)


def write_heatmap_tsv(grid: DataFrame, path: str) -> None:
    """Overwrite a TSV headed `day, hour, value` (one file: the grid is 168 rows)."""
    grid.select("day", "hour", "value").coalesce(1).write.mode("overwrite").options(
        header=True, sep="\t", lineSep="\n"
    ).csv(path)


def read_heatmap_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a heat-map TSV back with numeric types."""
    return spark.read.schema("day int, hour int, value bigint").options(
        header=True, sep="\t"
    ).csv(path)


def write_text_line(spark: SparkSession, line: DataFrame, path: str) -> None:
    """Write a one-row, one-column `value` frame as a text file."""
    line.select("value").coalesce(1).write.mode("overwrite").text(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored result with `df` and read it back.

    `path` must not be one of `df`'s own inputs: it is overwritten.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write one step of a long computation to a fresh shared folder and read it back.

    Unlike a checkpoint, the files tell the optimiser nothing about how they
    came about; what it infers from column names otherwise piles up in loops.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of a numeric key.

    The key's bounds are asked of the database first (one small query), then
    Spark issues `num_partitions` range queries; the first and last ranges
    are open-ended, so no row is lost or read twice at the edges.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
