"""Keeping the site's separately written stores in step: checks, merged records, lost reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import utc_date
from quire.functions.variants import as_number, as_text, json_value, member
from quire.operators.catalogue import distinct_book_ids, related_id_lists
from quire.operators.ordering import with_row_number
from quire.sources.tables import REVIEWS_SCHEMA

CHECKS = (
    "repeated_book",
    "unknown_related",
    "unknown_reviewed_book",
    "bad_rating",
    "unknown_reviewer",
    "unknown_scraped_book",
    "unknown_log_user",
)


def lost_reviews(logs: DataFrame, reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reviews posted on the site that the review table doesn't hold.

    A review is posted by a request whose logged response has a `user_comment`;
    requests that differ in `seq` alone are one. `overall` is NULL where the
    rating isn't one of 1 to 5.
    """
    posted = logs.where((F.col("query_type") == "POST") & F.contains("query", F.lit("/book/")))
    content = [c for c in logs.columns if c != "seq"]
    once = posted.groupBy(*content).agg(F.min("seq").alias("seq")).withColumn("body", json_value("response"))
    comment, rating = member(F.col("body"), "user_comment"), member(F.col("body"), "rating")
    after = F.expr("substring(query, locate('/book/', query) + 6)")
    stars = F.array(*[F.lit(n) for n in range(1, 6)])
    number = F.coalesce(as_number(rating), F.when(as_text(rating).rlike(r"\A[1-5]\z"), as_text(rating).try_cast("double")))
    posts = once.where(comment.isNotNull()).select(
        "seq",
        F.regexp_extract(after, r"\A[^/?]*", 0).alias("asin"),
        F.when(F.array_contains(stars.cast("array<double>"), number), number.cast("int")).alias("overall"),
        F.try_variant_get("body", "$.user_comment", "string").alias("reviewText"),
        F.date_format(utc_date("time_stamp"), "MM dd, yyyy").alias("reviewTime"),
        F.col("user_id").alias("reviewerID"),
        F.floor("time_stamp").alias("unixReviewTime"),
    )
    same = ["asin", "reviewerID", "reviewText", "reviewTime"]
    stored = reviews.select(*[F.col(c).alias(f"_{c}") for c in same])
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    # An inner join lets Spark broadcast the posts, which are few, and not shuffle all reviews.
    found = posts.join(stored, match).select("seq").distinct()
    names = accounts.select(F.col("id").cast("string").alias("reviewerID"), F.col("username").alias("reviewerName"))
    return posts.join(found, "seq", "left_anti").join(names, "reviewerID", "left").withColumn(
        "reviewerName", F.coalesce("reviewerName", F.lit("Guest"))
    )


def recoverable() -> Column:
    """Whether a lost review has what the review table needs."""
    return (F.col("asin") != "") & F.col("overall").isNotNull()


def as_review_rows(recovered: DataFrame, reviews: DataFrame) -> DataFrame:
    """Recovered reviews shaped as review rows, numbered after the stored ones in `seq` order."""
    last = reviews.agg(F.coalesce(F.max("idx"), F.lit(0))).scalar()
    rows = with_row_number(recovered, ["seq"], name="_n").withColumn("idx", last + F.col("_n"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in REVIEWS_SCHEMA])


def repaired_catalogue(books: DataFrame, bookinfo: DataFrame) -> DataFrame:
    """One record per book, the one with the lowest `seq`, and how many there were.

    A missing or empty title becomes the smallest scraped one of that book;
    so does the author, independently.
    """
    columns = books.columns
    kept = books.groupBy("asin").agg(F.min_by(F.struct(*columns), "seq").alias("r"), F.count("*").alias("copies")).select("r.*", "copies")
    scraped = bookinfo.groupBy("asin").agg(
        *[F.min(F.when(F.col(c) != "", F.col(c))).alias(f"_{c}") for c in ("title", "author")]
    )
    filled = {c: F.coalesce(F.when(F.col(c) != "", F.col(c)), F.col(f"_{c}")) for c in ("title", "author")}
    return kept.join(scraped, "asin", "left").withColumns(filled).select(*columns, "copies")


def dropped_records(books: DataFrame) -> DataFrame:
    """Records that a repair leaves out; `differs` marks those that say something else than the kept one."""
    # Maps can't be compared, their sorted entries can.
    content = [F.array_sort(F.map_entries(c)) if c == "salesRank" else F.col(c) for c in books.columns if c not in ("asin", "seq")]
    told = books.withColumn("_content", F.struct(*[c.alias(f"c{i}") for i, c in enumerate(content)]))
    kept = told.groupBy("asin").agg(F.min("seq").alias("_seq"), F.min_by("_content", "seq").alias("_kept"))
    return told.join(kept, "asin").where("seq != _seq").select(*books.columns, (~F.col("_content").eqNullSafe(F.col("_kept"))).alias("differs"))


def consistency_findings(books: DataFrame, reviews: DataFrame, accounts: DataFrame, bookinfo: DataFrame, logs: DataFrame) -> DataFrame:
    """`(check, item, fails, checked)`: each failing item of every check and how often it occurs.

    Items that pass are counted in one row per check, whose `item` is NULL.
    Values are counted before they meet the store that should know them.
    """
    ids = distinct_book_ids(books).select(F.col("asin").alias("item"))
    users = accounts.select(F.col("id").cast("string").alias("item")).distinct()

    def unknown(check: str, items: DataFrame, known: DataFrame) -> DataFrame:
        counted = items.toDF("item").groupBy("item").agg(F.count("*").alias("n"))
        return counted.join(known.withColumn("_known", F.lit(True)), "item", "left").select(
            F.lit(check).alias("check"), "item", F.col("_known").isNull().alias("fails"), "n"
        )

    repeated = books.groupBy(F.col("asin").alias("item")).agg(F.count("*").alias("rows"))
    good = F.coalesce(F.col("overall").between(1, 5), F.lit(False))
    findings = [
        repeated.select(F.lit("repeated_book").alias("check"), "item", (F.col("rows") > 1).alias("fails"), F.lit(1).cast("long").alias("n")),
        unknown("unknown_related", related_id_lists(books).select("related_asin"), ids),
        unknown("unknown_reviewed_book", reviews.select("asin"), ids),
        reviews.select(F.lit("bad_rating").alias("check"), F.col("idx").cast("string").alias("item"), (~good).alias("fails"), F.lit(1).cast("long").alias("n")),
        unknown("unknown_reviewer", reviews.where(F.col("reviewerID").rlike(r"\A[0-9]+\z")).select("reviewerID"), users),
        unknown("unknown_scraped_book", bookinfo.select("asin"), ids),
        unknown("unknown_log_user", logs.where("user_id != 'None'").select("user_id"), users),
    ]
    every = findings[0]
    for f in findings[1:]:
        every = every.unionByName(f)
    return every.groupBy("check", F.when(F.col("fails"), F.col("item")).alias("item"), "fails").agg(F.sum("n").alias("checked"))


def consistency_summary(findings: DataFrame) -> DataFrame:
    """`(check, checked, violations)` for every check, also where nothing was there to examine."""
    every = findings.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in CHECKS])).alias("check"))
    counts = findings.groupBy("check").agg(F.sum("checked").alias("checked"), F.sum(F.when(F.col("fails"), F.col("checked"))).alias("violations"))
    return every.join(counts, "check", "left").select("check", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked", "violations")])
