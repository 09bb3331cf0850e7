"""The related-books graph: connected clusters and bounded-hop reachability.

Both are iterative joins driven by a short loop on the Spark driver that
only decides when to stop; the data stays in DataFrames. Each iteration's
result is checkpointed to the shared checkpoint folder, which cuts the
lineage and makes a lost executor cost one iteration, not the whole job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.catalogue import related_books
from quire.sources.tables import require_checkpoint_dir


def related_edges(books: DataFrame) -> DataFrame:
    """Directed edges `(src, dst)` between distinct catalogue books, any relation."""
    return (
        related_books(books)
        .where(F.col("asin") != F.col("related_asin"))
        .select(F.col("asin").alias("src"), F.col("related_asin").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """`(node, label)`: the smallest node id of each node's undirected component.

    Works on edges alone and ends with a star around each component's smallest
    node. Every round links, for each node, its larger neighbours to the
    smallest node it knows, then its smaller ones, which shortens paths of any
    shape about by half. Ids can be of any type that sorts. A node with very
    many neighbours is a hot key of the joins, whose large partitions adaptive
    execution splits.
    """
    require_checkpoint_dir(nodes.sparkSession)
    # From the larger to the smaller node.
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = None
    while (new := _fingerprint(links)) != state:
        state = new
        links = _link_smaller(_link_larger(links)).checkpoint()
    return nodes.join(links.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("label")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes; equal when a round changed nothing."""
    hashed = F.xxhash64("u", "v").cast("decimal(38, 0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    # Larger neighbours reach the node through `links`; its smallest neighbour,
    # if smaller than the node itself, is one that the node links to.
    least = links.groupBy("u").agg(F.min("v").alias("least")).withColumnRenamed("u", "v")
    return links.join(least, "v", "left").select("u", F.coalesce("least", "v").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    others = links.join(least, "u").where(F.col("v") != F.col("least"))
    return (
        others.select(F.col("v").alias("u"), F.col("least").alias("v"))
        .unionByName(least.select("u", F.col("least").alias("v")))
        .distinct()
    )


def related_book_components(books: DataFrame) -> DataFrame:
    """`(asin, component, size)` over the undirected related-books graph."""
    nodes = books.select(F.col("asin").alias("node")).distinct()
    labels = connected_components(nodes, related_edges(books))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("asin"), F.col("label").alias("component"), "size"
    )


def within_hops(edges: DataFrame, h: int = 2) -> DataFrame:
    """`(asin, reached_asin, hops)`: other nodes reachable in 1..h steps, fewest steps.

    Breadth-first: each step extends only the pairs first reached in the
    previous step, and drops pairs already reached.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    require_checkpoint_dir(edges.sparkSession)
    # One row per node and number of steps: lists take far less room than pairs.
    near = edges.groupBy("src").agg(F.collect_list("dst").alias("near")).checkpoint()
    levels = [near.select(F.col("src").alias("asin"), "near")]
    for step in range(2, h + 1):
        via = levels[-1].select("asin", F.explode("near").alias("src")).join(near, "src").select("asin", "near", F.lit(True).alias("new"))
        for level in levels:
            via = via.unionByName(level.withColumn("new", F.lit(False)))
        lists = [F.flatten(F.collect_list(F.when(F.col("new") == new, F.col("near")))) for new in (True, False)]
        found = via.groupBy("asin").agg(lists[0].alias("near"), lists[1].alias("known"))
        found = found.select("asin", F.array_except("near", F.array_append("known", F.col("asin"))).alias("near"))
        levels.append(found if step == h else found.checkpoint())
    pairs = [level.select("asin", F.explode("near").alias("reached_asin"), F.lit(i).alias("hops")) for i, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, pairs)


def book_importance(books: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """`(asin, score, links_in)`: how often a reader who follows related-book links meets each book.

    The reader follows a random link with probability `follow`, else, or where a
    book has none, goes on at any book. Scores sum to 1, each within the
    relative `error`.

    Leaving out the jumps from books without links changes all scores by one
    factor, which the final division by their sum removes. Without them a score
    is 1 plus what links bring, and a step that changes no score by more than
    x proves all of them right within x.
    """
    spark = books.sparkSession
    require_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Numbers and lists keep small what each step sends; what is stored by node is not sent again.
    names = books.select("asin").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    edges = related_edges(books)
    for end in ("src", "dst"):
        edges = edges.withColumnRenamed(end, "asin").join(names, "asin").drop("asin").withColumnRenamed("node", end)
    edges = edges.checkpoint()
    out = edges.groupBy(F.col("src").alias("node")).agg(F.collect_list("dst").alias("links"))
    into = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("links_in"))
    links = names.select("node").join(out, "node", "left").repartition(parts, "node").checkpoint()
    scores = links.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("change"), F.col("links").isNotNull().alias("leads"))
    sums = [F.sum("score"), F.sum(F.when(F.col("leads"), F.col("score"))), F.max("change")]
    n, total, passed_on, change = scores.agg(F.count("*"), *sums).first()
    while n and change > error / 4:
        # The factor that makes the sum right saves many steps.
        factor = n / (total - follow * (passed_on or 0.0))
        share = F.col("score") * factor * follow / F.size("links")
        gained = links.join(scores.where("leads"), "node").select(F.explode("links").alias("node"), share.alias("share")).groupBy("node").agg(F.sum("share").alias("gained"))
        new = 1 + F.coalesce("gained", F.lit(0.0))
        scores = (
            scores.join(gained, "node", "left")
            .select("node", new.alias("score"), F.abs(new - F.col("score") * factor).alias("change"), "leads")
            .repartition(parts, "node")
            .checkpoint()
        )
        total, passed_on, change = scores.agg(*sums).first()
    found = names.join(scores, "node").join(into, "node", "left")
    return found.select("asin", (F.col("score") / F.lit(total)).alias("score"), F.coalesce("links_in", F.lit(0)).alias("links_in"))
