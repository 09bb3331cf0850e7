"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document of n shingles can only be similar to one that shares all but a few,
`missing(n)`, of them. So its shingles are put in one order for all documents,
rare ones first, and a prefix of them is indexed that is long enough for any similar
document to share an entry: single shingles for the rare ones, pairs for the
frequent ones. Frequent shingles fall into small groups by hash, and in a group
of p one pair more survives for every shingle beyond the first that two
documents share. Documents that share an entry are compared exactly. That gives
the groups; all links lie inside them and are counted there, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.recurring import recurring
from quire.llm.tables import stored, text_bytes
from quire.llm.words import Words, grams, joined, mix, spaced, split_words
from quire.operators.graph import connected_components

_LOW = np.uint64(1 << 62)  # a quarter of all hashes lie below
_FREQUENT = 32  # documents that make a shingle frequent
_TILE = 512  # sets of a group that a task compares with as many others
_LISTED = 1_000_000  # frequent shingles that tasks are told of, the most frequent ones


def missing(n, percent: int):
    """How many of its n shingles a document can lack in one that is similar."""
    return n - -(-n * percent // 100)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct shingles, sorted; a text of fewer words is one shingle."""
    hashes, at = grams(words, size)
    bounds = np.searchsorted(at, words.offsets)
    out = []
    for a, b, low, high in zip(bounds[:-1], bounds[1:], words.offsets[:-1], words.offsets[1:]):
        if a == b and high > low:
            out.append(np.array([joined(words.hashes[low:high])]))
        else:
            out.append(np.unique(hashes[a:b]))
    return out


def _name(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))], np.uint64).tobytes()


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """`(doc_id, n_shingles, component_id, n_links)`: groups of documents linked by similarity.

    Words are runs of anything but white space, A-Z in lower case. Two
    documents are linked if their sets of `shingle`-word sequences have a
    Jaccard similarity of `percent` or more; a shorter text counts as one
    sequence. `component_id` is the smallest `doc_id` that links lead to,
    itself included. `n_links` is the number of other documents that a document
    is linked with, those with an equal set included; it takes a comparison of
    all pairs in a group and is left out without `count_links`. Null, empty and blank texts have no shingles and no
    links. Documents with equal sets are compared once, and rows that repeat
    an id are each grouped by their own text. Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    expected = text_bytes(docs) // 6
    known = _without_partner(docs, shingle, percent, expected)
    groups = known.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("possible").alias("possible"), F.count("*").alias("docs"), F.max("n_shingles").alias("size"))
    sets = stored(_sets(docs, groups.where("possible").select(F.col("first").alias("doc_id"), "node"), shingle), "shingle-sets")
    nodes = stored(_with_private(sets, percent, expected), "comparable-sets")
    links = _links(nodes, percent)
    labels = connected_components(nodes.select("node"), links)
    if count_links:
        labels = stored(labels, "groups")
        equal = stored(groups.where("size > 0").select("node", "docs"), "equal-sets")
        counts = _link_counts(nodes, equal, labels, percent)
        n_links = F.coalesce("links", F.lit(0)) + F.col("docs") - 1
        labels = equal.join(labels, "node", "left").join(counts, "node", "left").select("node", F.coalesce("label", "node").alias("label"), n_links.alias("n_links"))
        found = stored(labels.where("node != label or n_links > 0"), "link-counts")
    else:
        found = labels.where("node != label")
    member = known.join(found, "node", "left").withColumn("class", F.coalesce("label", "node"))
    least = member.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    more = [F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count_links else []
    return member.join(least, "class").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), *more)


def _link_counts(nodes: DataFrame, equal: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """`(node, links)`: how many documents with other sets are similar to each set.

    Large groups are dealt into tiles by hash, and every two tiles meet in one
    task; small groups share tasks.
    """
    linked = labels.where("node != label")
    members = stored(linked.unionByName(linked.select(F.col("label").alias("node"), "label").distinct()), "linked-sets")
    large = stored(members.groupBy("label").agg(F.ceil(F.count("*") / _TILE).cast("int").alias("tiles")).where("tiles > 1"), "large-groups")
    buckets = max(64, members.count() // _TILE)
    full = members.join(large, "label", "left").join(nodes.select("node", "shingles"), "node").join(equal, "node")
    tiles = F.coalesce("tiles", F.lit(1))
    dealt = full.withColumn("tile", F.pmod(F.xxhash64("node"), tiles).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    bucket = F.when(F.col("tiles").isNull(), F.pmod(F.xxhash64("label"), F.lit(buckets))).otherwise(F.xxhash64("label"))
    pairs = dealt.select(bucket.alias("bucket"), F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "label", "node", "docs", "shingles")

    def count(table: pa.Table) -> pa.Table:
        first, second = table["a"][0].as_py(), table["b"][0].as_py()
        tile, docs = table["tile"].to_numpy(), table["docs"].to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()]
        group = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(group, kind="stable")
        links = np.zeros(len(sets), np.int64)
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            left, right = rows[tile[rows] == first], rows[tile[rows] == second]
            similar = _similar([sets[i] for i in left], [sets[i] for i in right], percent, first == second)
            links[left] += similar @ docs[right]
            if first != second:
                links[right] += docs[left] @ similar
        return pa.table({"node": table["node"], "links": links})

    return pairs.groupBy("bucket", "a", "b").applyInArrow(count, "node binary, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool) -> np.ndarray:
    """Which sets of one list are similar to which of another, as a matrix; if both are the `same`, to which others."""
    sizes = np.array([len(s) for s in left + right], np.int64)
    both = np.zeros((len(left), len(right)), np.int64)
    if left and right:
        _, column, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        shared = times > 1 + same
        used = shared[column]
        column, row = (np.cumsum(shared) - 1)[column[used]], row[used]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        width = min(4096, int(column[-1]) + 1) if len(column) else 1
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [start, start + width])
            held = np.zeros((len(sizes), width), np.float32)
            held[row[low:high], column[low:high] - start] = 1
            both += (held[: len(left)] @ held[len(left) :].T).astype(np.int64)
    either = sizes[: len(left), None] + sizes[None, len(left) :] - both
    similar = (both * 100 >= either * percent).astype(np.int64)
    if same:
        np.fill_diagonal(similar, 0)
    return similar


def _without_partner(docs: DataFrame, shingle: int, percent: int, expected: int) -> DataFrame:
    """`(doc_id, n_shingles, node, possible)`; `possible` is false if too many shingles occur in no other document.

    Looks at a quarter of all shingles, chosen by hash. If more of those than
    a similar document may lack are a document's own, nothing is similar to it.
    """

    def profile(batches):
        for batch in batches:
            for words in split_words(batch.column(1), spaced, True):
                sets = shingle_sets(words, shingle)
                columns = [pa.array([len(s) for s in sets]), pa.array([int(np.searchsorted(s, _LOW)) for s in sets]), pa.array([_name(s) for s in sets])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(sets)), *columns], ["doc_id", "n_shingles", "low", "node"])

    def low_shingles(batch):
        ids = batch.column(0).to_numpy()
        for words in split_words(batch.column(1), spaced, True):
            sets = [s[: np.searchsorted(s, _LOW)] for s in shingle_sets(words, shingle)]
            own = np.repeat(ids[words.first : words.first + len(sets)], [len(s) for s in sets])
            yield np.concatenate(sets) * np.uint64(4), own, np.zeros(len(own), np.int32)

    shared = recurring(docs, low_shingles, expected // 4).groupBy("id").agg(F.sum(F.octet_length("places") / 4).cast("long").alias("shared"))
    rows = docs.mapInArrow(profile, "doc_id long, n_shingles long, low long, node binary")
    n = F.col("n_shingles")
    own = F.col("low") - F.coalesce("shared", F.lit(0))
    can_lack = n - F.ceil(n * percent / 100)
    found = rows.join(shared.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", "node", ((own <= can_lack) & (n > 0)).alias("possible"))
    return stored(found, "shingle-counts")


def _sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """`(node, number, shingles)`: the sets of one document for each node."""

    def run(batches):
        for batch in batches:
            for words in split_words(batch.column(0), spaced, True):
                sets = shingle_sets(words, shingle)
                nodes = batch.column(1).slice(words.first, len(sets))
                own = pa.array([_name(s) == n.as_py() for s, n in zip(sets, nodes)])
                numbers = pa.array([int.from_bytes(n.as_py()[:8], "little", signed=True) for n in nodes], pa.int64())
                rows = pa.RecordBatch.from_arrays([nodes, numbers, pa.array([s.tobytes() for s in sets])], ["node", "number", "shingles"])
                yield rows.filter(own)

    # A repeated id can bring other texts, whose sets have other names.
    return docs.hint("shuffle_hash").join(wanted, "doc_id").select("text", "node").mapInArrow(run, "node binary, number long, shingles binary").dropDuplicates(["node"])


def _with_private(sets: DataFrame, percent: int, expected: int) -> DataFrame:
    """`(node, n, private, shingles)` of the sets that can still have a partner, now counted exactly.

    `private` is how many shingles no other set has.
    """

    def all_shingles(batch):
        blobs = [np.frombuffer(b, np.uint64) for b in batch.column(1).to_pylist()]
        own = np.repeat(batch.column(0).to_numpy(), [len(b) for b in blobs])
        yield np.concatenate(blobs), own, np.zeros(len(own), np.int32)

    shared = recurring(sets.select("number", "shingles"), all_shingles, expected // 4).groupBy("id").agg(F.sum(F.octet_length("places") / 4).cast("long").alias("shared"))
    n = (F.octet_length("shingles") / 8).cast("long")
    counted = sets.join(shared.withColumnRenamed("id", "number"), "number").select("node", n.alias("n"), (n - F.col("shared")).alias("private"), "shingles")
    return counted.where(F.col("private") <= F.col("n") - F.ceil(F.col("n") * percent / 100))


def _frequent(nodes: DataFrame) -> np.ndarray:
    """The shingles that many sets share, sorted; at most `_LISTED`.

    Any list gives right results. A good one keeps common passages from being
    indexed one shingle at a time.
    """

    def run(batches):
        for batch in batches:
            hashes, n = np.unique(np.concatenate([np.frombuffer(b, np.uint64) for b in batch.column(0).to_pylist()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 1].view(np.int64)), pa.array(n[n > 1])], ["h", "n"])

    counts = nodes.select("shingles").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > _FREQUENT).orderBy(F.desc("n"), "h").limit(_LISTED).select("h").toArrow()
    return np.sort(rows["h"].to_numpy().view(np.uint64))


def entries(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a sorted set: any similar set has one of them too."""
    n = len(shingles)
    needed = missing(n, percent) + 1
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        rare, common = shingles[~often], shingles[often]
    else:
        rare, common = shingles, shingles[:0]
    out = [mix(rare[:needed])]
    needed -= len(rare)
    if needed > 0:
        order = np.sort(mix(common ^ np.uint64(0xA0761D6478BD642F)))
        # Groups depend on the size, and the smaller of two similar sets can be one level lower.
        for level in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
            bits = max(0, level - 2)
            group = order >> np.uint64(64 - bits) if bits else np.zeros(len(order), np.uint64)
            gained = np.cumsum(np.append(False, group[1:] == group[:-1]))
            end = int(np.searchsorted(gained, needed)) + 1
            prefix, group = order[:end], group[:end]
            step = 1
            while step < len(prefix) and (same := np.flatnonzero(group[step:] == group[:-step])).size:
                out.append(mix(prefix[same] * np.uint64(0xE7037ED1A0B428DB) + prefix[same + step] + np.uint64(level)))
                step += 1
    return np.unique(np.concatenate(out))


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """`(src, dst)`: links that connect whatever is similar, not all of them.

    First every entry's sets are compared with one of them, its hub, the one
    with the fewest shingles of its own. Most copies of a text are then in one
    component. What is left are similar sets in different components. Those
    near a hub are found by what they both do differently from it, which in
    a large group few sets share; the others by their entries again.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(_frequent(nodes))

    def index(batches):
        for batch in batches:
            found = [entries(np.frombuffer(b, np.uint64), shared.value, percent) for b in batch.column(3).to_pylist()]
            which = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            rows = [batch.column(i).take(which) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), *rows], ["entry", "node", "n", "private"])

    rows = nodes.select("node", "n", "private", "shingles").mapInArrow(index, "entry long, node binary, n long, private long")
    hubs = rows.groupBy("entry").agg(F.min(F.struct("private", "node", "n")).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    rows = stored(rows.join(hubs, "entry").select("entry", "node", "n", "private", "hub"), "shingle-index")

    node, hub = F.col("node"), F.col("hub.node")
    compared = stored(_compared(rows.where(node != hub).select(node.alias("src"), hub.alias("dst")).distinct(), nodes, percent), "compared-with-hubs")
    links = compared.where("similar").select("src", "dst")
    labels = stored(connected_components(nodes.select("node"), links), "first-components")
    more = _by_differences(compared, labels, percent).unionByName(_by_entries(rows, compared, labels, percent)).distinct()
    return links.unionByName(_compared(more, nodes, percent).where("similar").select("src", "dst"))


def _by_entries(rows: DataFrame, compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share an entry, at least one of them far from its hub."""
    far = compared.where("apart is null").select(F.col("src").alias("node"), F.col("dst").alias("hub"), F.lit(True).alias("far"))
    every = rows.select("entry", "node", "n", "private", F.col("hub.node").alias("hub")).join(far, ["node", "hub"], "left").join(labels, "node")
    open_entries = every.groupBy("entry").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.max("far").alias("c")).where("a != b and c").select("entry")
    left = stored(every.join(open_entries, "entry"), "open-entries")
    a, b = left.alias("a"), left.alias("b")
    most = F.least(F.col("a.n") - F.col("a.private"), F.col("b.n") - F.col("b.private"))
    close = most * 100 >= (F.col("a.n") + F.col("b.n") - most) * percent
    apart = (F.col("a.entry") == F.col("b.entry")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
    return a.join(b, apart & close & F.coalesce("a.far", "b.far", F.lit(False))).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def _by_differences(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough of their differences from one hub.

    Sets that differ from the hub in p and q shingles, c of them the same, differ
    from each other in p + q - 2c. If they are similar but not both similar to the
    hub, c is at least `needed`, so some shared difference is among all but
    the last `needed` - 1 of each, in one order, rare ones first.
    """
    mine = compared.where("apart is not null").select(F.col("src").alias("node"), F.col("dst").alias("hub"), "n", "n_hub", "similar", "apart").join(labels, "node")
    open_hubs = mine.groupBy("hub").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("hub")

    def spread(batches):
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(6)]
            which = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            sizes = pa.array([len(f) for f in found])
            rows = [batch.column(i).take(which) for i in range(6)]
            yield pa.RecordBatch.from_arrays([*rows, sizes.take(which), pa.array(np.concatenate(found))], ["node", "hub", "n", "n_hub", "similar", "label", "p", "shingle"])

    schema = "node binary, hub binary, n long, n_hub long, similar boolean, label binary, p long, shingle long"
    each = stored(mine.join(open_hubs, "hub").select("node", "hub", "n", "n_hub", "similar", "label", "apart").mapInArrow(spread, schema), "differences")
    often = each.groupBy("hub", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    shared = each.join(often, ["hub", "shingle"])
    from_hub = ((100 + percent) * F.col("p") - (100 - percent) * (F.col("n") + F.col("n_hub"))) / 200
    needed = F.when(F.col("similar"), F.floor(percent * F.col("p") / (100 + percent)) + 1).otherwise(F.greatest(F.ceil(from_hub), F.lit(1)))
    own = Window.partitionBy("hub", "node")
    ranked = shared.withColumn("k", F.count("*").over(own)).withColumn("rank", F.row_number().over(own.orderBy("times", "shingle")))
    index = stored(ranked.where(F.col("rank") <= F.col("k") - needed + 1).select("hub", "shingle", "node", "label", "n", "p", "k"), "difference-index")
    a, b = index.alias("a"), index.alias("b")
    least = F.col("a.p") + F.col("b.p") - 2 * F.least("a.k", "b.k")
    close = least * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)
    same = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle"))
    return a.join(b, same & (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label")) & close).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def _compared(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Add to each pair its sizes, whether it is similar, and, if at least half alike, the shingles that only one has."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                apart = np.setxor1d(a, b, assume_unique=True)
                both = (len(a) + len(b) - len(apart)) // 2
                rows.append((len(a), len(b), both * 100 >= (both + len(apart)) * percent, apart.tobytes() if both >= len(apart) else None))
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["src", "dst", "n", "n_hub", "similar", "apart"])

    left = nodes.select(F.col("node").alias("src"), F.col("shingles").alias("x"))
    right = nodes.select(F.col("node").alias("dst"), F.col("shingles").alias("y"))
    sets = pairs.join(left, "src").join(right, "dst").select("src", "dst", "x", "y")
    return sets.mapInArrow(run, "src binary, dst binary, n long, n_hub long, similar boolean, apart binary")
