"""Batch updates: submitted reviews, books and accounts, and the log append.

The site wrote one row at a time; here each batch is validated as a whole.
Every operator returns one row per submitted row with `accepted` and a
`reason` for rejections, and the rows to add to the stored table. New keys
are numbered after the stored maximum in `seq` order of the accepted rows,
using a range-partitioned numbering rather than one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import fold_name, parse_form_number, parse_rating, split_words
from quire.operators.ordering import with_row_number
from quire.sources.tables import RELATED_LISTS, REVIEWS_SCHEMA


def _first_in_batch(rows: DataFrame, key: str, eligible: str = "_ok") -> DataFrame:
    """Mark `_first`: the lowest-seq eligible row of each key value.

    The minimum is an aggregate (combined map-side), so a key repeated by a
    large share of the batch still reduces to one row before the join back.
    """
    firsts = (
        rows.where(F.col(eligible))
        .groupBy(key)
        .agg(F.min("seq").alias("_min_seq"))
    )
    return rows.join(firsts, key, "left").withColumn(
        "_first", F.coalesce(F.col("seq") == F.col("_min_seq"), F.lit(False))
    ).drop("_min_seq")


def _number_accepted(rows: DataFrame, base: DataFrame, name: str) -> DataFrame:
    """Give accepted rows `name` = base + their 1-based order by seq.

    `base` is a one-row frame with column `_base` (the stored maximum).
    """
    accepted = rows.where(F.col("accepted")).select("seq")
    numbered = with_row_number(accepted, ["seq"], name="_n")
    # The stored maximum is a scalar subquery, evaluated once.
    stored_max = base.select(F.coalesce(F.col("_base"), F.lit(0)).cast("bigint")).scalar()
    ids = numbered.select("seq", (stored_max + F.col("_n")).alias(name))
    return rows.join(ids, "seq", "left")


def review_submission(
    submissions: DataFrame,
    reviews: DataFrame | None,
    run_date,
    base: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate submitted reviews and number the accepted ones after the stored reviews.

    Returns `(result, new_rows)`. `result` has one row per submission:
    `(seq, accepted, reason, idx, asin, overall, reviewerName, reviewTime)`;
    reason is 'missing_asin' or 'bad_rating'. `new_rows` are the accepted
    rows shaped as review rows. The book need not exist and texts are kept
    as written.
    """
    rating = parse_rating(F.col("overall"))
    checked = submissions.withColumn(
        "reason",
        F.when(F.col("asin").isNull() | (F.col("asin") == ""), F.lit("missing_asin"))
        .when(rating.isNull(), F.lit("bad_rating")),
    ).withColumn("accepted", F.col("reason").isNull())
    if base is None:
        base = reviews.agg(F.max("idx").alias("_base"))
    numbered = _number_accepted(checked, base, "idx")
    day = F.date_format(F.lit(run_date).cast("date"), "MM dd, yyyy")
    shaped = numbered.select(
        "seq",
        "accepted",
        "reason",
        "idx",
        "asin",
        F.when(F.col("accepted"), rating).alias("overall"),
        F.coalesce("reviewerName", F.lit("Guest")).alias("reviewerName"),
        F.when(F.col("accepted"), day).alias("reviewTime"),
        "reviewText",
        "helpful",
        "reviewerID",
        "summary",
        F.col("unixReviewTime").try_cast("bigint").alias("unixReviewTime"),
    )
    result = shaped.select(
        "seq", "accepted", "reason", "idx", "asin", "overall", "reviewerName", "reviewTime"
    )
    new_rows = shaped.where(F.col("accepted")).select(*REVIEWS_SCHEMA.fieldNames())
    return result, new_rows


def account_registration(
    registrations: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register new accounts, refusing names taken ignoring case and trailing spaces.

    Returns `(result, new_rows)`. Reasons, in order: 'missing_name',
    'missing_password', 'name_taken', 'duplicate_in_batch' (all but the
    lowest seq of the remaining rows sharing a name). Accepted rows get ids
    after the stored maximum and isadmin false when missing.
    """
    taken = accounts.select(fold_name("username").alias("_name")).distinct().withColumn(
        "_taken", F.lit(True)
    )
    rows = registrations.withColumn("_name", fold_name("username")).join(taken, "_name", "left")
    early = (
        F.when(F.col("_name").isNull() | (F.col("_name") == ""), F.lit("missing_name"))
        .when(F.col("password").isNull(), F.lit("missing_password"))
        .when(F.col("_taken"), F.lit("name_taken"))
    )
    rows = rows.withColumn("_early", early).withColumn("_ok", F.col("_early").isNull())
    rows = _first_in_batch(rows, "_name")
    rows = rows.withColumn(
        "reason",
        F.coalesce(
            "_early", F.when(~F.col("_first"), F.lit("duplicate_in_batch"))
        ),
    ).withColumn("accepted", F.col("reason").isNull())
    base = accounts.agg(F.max("id").alias("_base"))
    numbered = _number_accepted(rows, base, "id")
    result = numbered.select(
        "seq",
        "accepted",
        "reason",
        "id",
        "username",
        F.when(F.col("accepted"), F.coalesce("isadmin", F.lit(False)))
        .otherwise(F.col("isadmin"))
        .alias("isadmin"),
        "password",
    )
    new_rows = result.where(F.col("accepted")).select(
        "id", "username", "password", "isadmin"
    )
    return result.drop("password"), new_rows


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up each requested name's account, ignoring case and trailing spaces."""
    acc = accounts.select(
        fold_name("username").alias("_name"), F.col("id"), F.col("isadmin")
    )
    rows = requests.select("seq", "username", fold_name("username").alias("_name"))
    joined = rows.join(acc, "_name", "left")
    return joined.select(
        "seq",
        "username",
        F.col("id").isNotNull().alias("found"),
        "id",
        "isadmin",
    )


def book_submission(
    submissions: DataFrame, books: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Shape submitted book forms into nested records and accept new ids.

    Returns `(result, new_rows)`. The price is parsed from its trimmed text;
    the four related lists and the category are split at spaces with empty
    pieces dropped. Reasons, in order: 'missing_asin', 'bad_price', 'exists',
    'duplicate_in_batch'. New rows get an empty salesRank and seq numbers
    after the stored maximum.
    """
    price = parse_form_number(F.col("price"))
    known = books.select("asin").distinct().withColumn("_exists", F.lit(True))
    shaped = submissions.select(
        "seq",
        "asin",
        "title",
        "brand",
        "imUrl",
        price.alias("price"),
        *[split_words(n).alias(n) for n in RELATED_LISTS],
        F.array(split_words("category")).alias("categories"),
    )
    shaped = shaped.join(known, "asin", "left")
    early = (
        F.when(F.col("asin").isNull() | (F.col("asin") == ""), F.lit("missing_asin"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("_exists"), F.lit("exists"))
    )
    rows = shaped.withColumn("_early", early).withColumn("_ok", F.col("_early").isNull())
    rows = _first_in_batch(rows, "asin")
    rows = rows.withColumn(
        "reason",
        F.coalesce("_early", F.when(~F.col("_first"), F.lit("duplicate_in_batch"))),
    ).withColumn("accepted", F.col("reason").isNull())
    result = rows.select(
        "seq",
        "accepted",
        "reason",
        "asin",
        "price",
        *RELATED_LISTS,
        "categories",
    )
    base = books.agg(F.max("seq").alias("_base"))
    numbered = _number_accepted(rows.where(F.col("accepted")), base, "_new_seq")
    new_rows = numbered.select(
        "asin",
        "title",
        F.lit(None).cast("string").alias("author"),
        "brand",
        F.lit(None).cast("string").alias("description"),
        "price",
        "imUrl",
        "categories",
        F.create_map().cast("map<string,bigint>").alias("salesRank"),
        F.struct(*RELATED_LISTS).alias("related"),
        F.col("_new_seq").alias("seq"),
    )
    return result, new_rows.select(*books.columns)


def id_list_pieces(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """`(line_no, pos, asin)`: one row per comma-separated piece, pos 0-based."""
    pieces = lines.select(
        "line_no", F.posexplode(F.split("value", ",", -1)).alias("pos", "asin")
    ).select("line_no", F.col("pos").cast("int").alias("pos"), "asin")
    return pieces if keep_empty else pieces.where(F.col("asin") != "")


def load_id_list(lines: DataFrame, n: int = 1000) -> DataFrame:
    """Pieces of each line with pos < n, empty pieces included."""
    return id_list_pieces(lines).where(F.col("pos") < n)


def drop_scraped_ids(lines: DataFrame, bookinfo: DataFrame) -> DataFrame:
    """Queued ids (non-empty pieces) that are not yet in the bookinfo table."""
    done = bookinfo.select("asin").distinct()
    return id_list_pieces(lines, keep_empty=False).join(done, "asin", "left_anti").select(
        "line_no", "pos", "asin"
    )
