"""Communities of closely linked nodes, by moving nodes to where modularity grows.

Every node starts alone. In each round a part of the nodes, drawn by hash, move
to the neighbouring community that gains most; moving all at once would make
neighbours swap places for ever. When moves stop paying, communities become
the nodes of a smaller graph and the same begins again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.graph import connected_components, related_edges
from quire.sources.files import settled
from quire.sources.tables import require_checkpoint_dir


def _settle(links: DataFrame, total: float, rounds: int, start: DataFrame | None = None) -> DataFrame:
    """`(node, community, degree)` after moving nodes until hardly any moves pay, from `start` or from each alone."""
    degrees = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    place = settled(degrees.withColumn("community", F.col("node")) if start is None else degrees.join(start, "node"), "communities")
    n = place.count()
    for turn in range(rounds):
        may_move = lambda node: F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 0
        sizes = place.groupBy("community").agg(F.sum("degree").alias("size"))
        at = place.join(sizes, "community").select("node", "community", "size")
        # Links are by far the largest table: only those of nodes that may move are sent, once to their neighbours' places and once back.
        near = links.where("src != dst").where(may_move("src")).join(at.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "community", "size", "weight")
        own = at.where(may_move("node")).withColumn("weight", F.lit(0.0))
        options = near.unionByName(own).repartition("node").groupBy("node", "community").agg(F.sum("weight").alias("inside"), F.max("size").alias("size"))
        options = options.join(place.select("node", "degree", F.col("community").alias("now")), "node")
        others = F.col("size") - F.when(F.col("community") == F.col("now"), F.col("degree")).otherwise(0)
        gain = F.col("inside") - F.col("degree") * others / F.lit(2 * total)
        best = options.groupBy("node").agg(F.max(F.struct(F.round(gain, 9).alias("gain"), (F.col("community") == F.col("now")).alias("stay"), F.col("community").alias("to"))).alias("best"))
        moved = F.coalesce(~F.col("best.stay"), F.lit(False)).alias("moved")
        place = settled(place.select("node", "degree", "community").join(best, "node", "left").select("node", "degree", F.coalesce("best.to", "community").alias("community"), moved), "communities")
        if place.where("moved").count() <= n // 200:
            break
    return place.select("node", "community", "degree")


def communities(nodes: DataFrame, edges: DataFrame, rounds: int = 12) -> DataFrame:
    """`(node, community)`: groups with many links inside and few between them.

    `edges` holds `(src, dst)` in any direction, repeats allowed. A community is
    connected by its own links and named after its smallest node; a node
    without links is alone.
    """
    require_checkpoint_dir(nodes.sparkSession)
    once = settled(edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "communities")
    both = once.unionByName(once.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = first = settled(both.withColumn("weight", F.lit(1.0)), "communities")
    total, label, n = float(once.count()), None, None
    while total:
        place = _settle(links, total, rounds)
        moved = place.select("node", "community")
        label = moved if label is None else label.join(moved.withColumnRenamed("node", "was").withColumnRenamed("community", "next"), F.col("community") == F.col("was")).select("node", F.col("next").alias("community"))
        label = settled(label, "communities")
        before, n = n, moved.select("community").distinct().count()
        if n == before or n == moved.count():
            break
        ends = [moved.select(F.col("node").alias(end), F.col("community").alias(f"{end}_in")) for end in ("src", "dst")]
        links = settled(links.join(ends[0], "src").join(ends[1], "dst").groupBy(F.col("src_in").alias("src"), F.col("dst_in").alias("dst")).agg(F.sum("weight").alias("weight")), "communities")
    if label is None:
        return nodes.select("node", F.col("node").alias("community"))
    # Nodes that were carried along with their first community may now fit elsewhere.
    label = _settle(first, total, rounds, label).select("node", "community")
    # Parts of a community that only other communities connect stand on their own.
    ends = [label.select(F.col("node").alias(end), F.col("community").alias(f"{end}_in")) for end in ("src", "dst")]
    inside = once.join(ends[0], "src").join(ends[1], "dst").where("src_in = dst_in").select("src", "dst")
    return connected_components(nodes, inside).withColumnRenamed("label", "community")


def modularity(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """`(communities, links, modularity)` of a grouping `(node, community)`; NULL without links."""
    once = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    ends = [labels.select(F.col("node").alias(end), F.col("community").alias(f"{end}_in")) for end in ("src", "dst")]
    placed = once.join(ends[0], "src").join(ends[1], "dst")
    inside = F.when(F.col("src_in") == F.col("dst_in"), 1).otherwise(0)
    each = placed.select(F.explode(F.array(F.struct(F.col("src_in").alias("community"), inside.alias("inside")), F.struct(F.col("dst_in").alias("community"), F.lit(0).alias("inside")))).alias("e"))
    sums = each.groupBy("e.community").agg(F.sum("e.inside").alias("i"), F.count("*").alias("d"))
    whole = sums.agg(F.sum("d").alias("ends"), F.sum("i").alias("inside"), F.sum(F.col("d").cast("double") ** 2).alias("squares"))
    value = 2 * F.col("inside") / F.col("ends") - F.col("squares") / F.col("ends") ** 2
    count = labels.agg(F.count_distinct("community").alias("communities"))
    return count.crossJoin(F.broadcast(whole)).select("communities", (F.col("ends") / 2).cast("long").alias("links"), value.alias("modularity"))


def book_communities(books: DataFrame) -> DataFrame:
    """`(asin, community, size)` over the related-books graph."""
    labels = communities(books.select(F.col("asin").alias("node")).distinct(), related_edges(books))
    sizes = labels.groupBy("community").agg(F.count("*").alias("size"))
    return labels.join(sizes, "community").select(F.col("node").alias("asin"), "community", "size")
