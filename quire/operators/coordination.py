"""Reviewers who keep giving the same ratings to the same books.

Two reviewers are linked by a number of equal ratings. A book that very many
reviewed would pair all of them, so a pair is looked for only through books
that are not among the most reviewed ones of either reviewer: of `shared` books
rated alike, the least reviewed is always such a one. Reviewers with the very
same ratings stand for each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.graph import connected_components
from quire.sources.tables import require_checkpoint_dir


def _alike(ratings: DataFrame, shared: int) -> DataFrame:
    """`(reviewerID, same)`: reviewers with enough ratings; `same` is the smallest with equal ones."""
    sums = [F.sum(F.xxhash64("asin", "overall", F.lit(seed)).cast("decimal(38,0)")).alias(f"s{seed}") for seed in (1, 2)]
    marked = ratings.groupBy("reviewerID").agg(F.count("*").alias("n"), *sums).where(F.col("n") >= shared)
    return marked.withColumn("same", F.min("reviewerID").over(Window.partitionBy("n", "s1", "s2"))).select("reviewerID", "same")


def reviewer_links(ratings: DataFrame, shared: int) -> DataFrame:
    """`(src, dst)`, both ways: reviewers who gave at least `shared` books an equal rating `(reviewerID, asin, overall)`."""
    times = ratings.groupBy("asin", "overall").agg(F.count("*").alias("times"))
    common = times.withColumn("readers", F.sum("times").over(Window.partitionBy("asin"))).where("times > 1").drop("times")
    from_top = Window.partitionBy("reviewerID").orderBy(F.desc("readers"), "asin")
    ranked = ratings.join(common, ["asin", "overall"]).withColumn("place", F.dense_rank().over(from_top))
    ranked = ranked.select("reviewerID", "asin", F.xxhash64("asin", "overall").alias("rating"), "place").checkpoint()
    own = ranked.groupBy("reviewerID").agg(F.collect_set("rating").alias("ratings"), (F.count("*") > F.max("place")).alias("again"), F.count("*").alias("n"))
    rare = ranked.where(F.col("place") >= shared).join(own.select("reviewerID", "n"), "reviewerID").select(F.struct("n", "reviewerID").alias("who"), "rating")
    # Pairs travel with the ratings of `few`, who has no more of them than `many`.
    pairs = rare.withColumnRenamed("who", "few").join(rare.withColumnRenamed("who", "many"), "rating").where("few < many")
    pairs = pairs.select(F.col("few.reviewerID").alias("few"), F.col("many.reviewerID").alias("many")).distinct()
    sides = [own.select(F.col("reviewerID").alias(end), F.col("ratings").alias(f"{end}_ratings"), F.col("again").alias(f"{end}_again")) for end in ("few", "many")]
    equal = pairs.join(sides[0], "few").join(sides[1], "many").withColumn("equal", F.array_intersect("few_ratings", "many_ratings"))
    found = equal.where(F.size("equal") >= shared).select("few", "many", F.when(F.expr("few_again and many_again"), F.col("equal")).alias("equal")).checkpoint()
    # A book counts once, however many of its ratings agree.
    books = found.select("few", "many", F.explode("equal").alias("rating")).join(ranked.select("rating", "asin").distinct(), "rating")
    enough = books.groupBy("few", "many").agg(F.count_distinct("asin").alias("books")).where(F.col("books") >= shared)
    links = found.where("equal is null").select("few", "many").unionByName(enough.select("few", "many"))
    ways = F.array(F.struct(F.col("few").alias("src"), F.col("many").alias("dst")), F.struct(F.col("many").alias("src"), F.col("few").alias("dst")))
    return links.select(F.inline(ways))


def coordinated_reviewers(reviews: DataFrame, shared: int = 3, least_links: int = 2) -> DataFrame:
    """`(reviewerID, group_id, members, links)` of reviewers in groups that rate alike.

    Two reviewers are linked by `shared` different books to which both gave one
    rating. Whoever has fewer than `least_links` links to others who remain
    drops out, until nobody does.
    """
    require_checkpoint_dir(reviews.sparkSession)
    known = reviews.select("reviewerID", "asin", "overall").where("reviewerID is not null and overall is not null and asin is not null").repartition("reviewerID").distinct().checkpoint()
    alike = _alike(known, shared).checkpoint()
    first = known.join(alike.where("reviewerID = same").select("reviewerID"), "reviewerID", "left_semi")
    links = reviewer_links(first, shared).checkpoint()
    within = first.groupBy("reviewerID").agg(F.count_distinct("asin").alias("books")).where(F.col("books") >= shared).select(F.col("reviewerID").alias("same"))
    weights = alike.groupBy("same").agg(F.count("*").alias("weight"))
    # Reviewers with equal ratings are linked to each other if these cover enough books.
    nodes = weights.join(within, "same").select(F.col("same").alias("node"), "weight").checkpoint()
    left = None
    while left != (left := nodes.count()):
        weight = nodes.select(F.col("node").alias("dst"), "weight")
        reach = links.join(weight, "dst").groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("others"))
        degree = F.col("weight") - 1 + F.coalesce("others", F.lit(0))
        nodes = nodes.select("node", "weight").join(reach, "node", "left").withColumn("links", degree).where(F.col("links") >= least_links).drop("others").checkpoint()
    kept = nodes.select("node")
    inside = links.join(kept.withColumnRenamed("node", "src"), "src", "left_semi").join(kept.withColumnRenamed("node", "dst"), "dst", "left_semi")
    groups = connected_components(kept, inside).join(nodes, "node")
    sizes = groups.groupBy("label").agg(F.sum("weight").alias("members"))
    found = groups.join(sizes, "label").select(F.col("node").alias("same"), F.col("label").alias("group_id"), "members", "links")
    return alike.join(found, "same").select("reviewerID", "group_id", "members", F.col("links").cast("long").alias("links"))
