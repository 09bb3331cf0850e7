"""Personal data in texts, and the words around it that give it away.

Addresses, card and phone numbers are found by their form. A word that the
corpus hardly ever uses except near one of them reveals it even when the
address itself is gone. So co-occurrence over the whole corpus estimates how
much of an entity's information each nearby word carries; words above a
threshold are generalised, or removed where their general form tells as much.

Everything here is a Spark column expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored

# Possessive forms and look-behinds find the same matches as the plain patterns
# in the comments, in time that grows with the text, not with its square.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM = r"[\p{L}\p{N}]++"
_NO_TERM = r"[^\p{L}\p{N}]+"
_SPAN = "struct<start:int,end:int,rank:int,kind:string,entity:string,before:string,after:string>"
_EXTRA = "struct<start:int,end:int,rank:int,kind:string,general:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _scan(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """0, then the running results of `join` over an array; copies the array for every element."""
    return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running results of `join` over an array of non-negative integers.

    Works in blocks as long as their number, so arrays of many thousands stay fast.
    """

    def blocks(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(v), width), lambda i: _scan(F.slice(v, i, width), join))

    def whole(parts: Column) -> Column:
        before = _scan(F.transform(parts, lambda p: F.element_at(p, -1)), join)
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda p, b: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda x: join(x, b))))

    return _let(values, lambda v: F.when(F.size(v) > 0, _let(blocks(v), whole)).otherwise(F.array().cast("array<int>")))


def _matches(text: Column, pattern: str, make: Callable[[Column, Column, Column], Column]) -> Column:
    """`make(end, match, place)` of every match; ends count characters, places matches."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), _let(parts, lambda p: _placed(p, make)))


def _placed(parts: Column, make: Callable[[Column, Column, Column], Column]) -> Column:
    found, gaps = parts["found"], parts["gaps"]
    ends = running(F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i))), lambda a, b: a + b)
    return _let(ends, lambda e: F.transform(found, lambda m, i: make(F.get(e, i), m, i)))


def _luhn(digits: Column) -> Column:
    """Whether a digit string ends in the right check digit."""

    def add(total: Column, i: Column) -> Column:
        x = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, x).when(x > 4, 2 * x - 9).otherwise(2 * x)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, reach: int) -> Column:
    """Valid matches of one kind, each with the `reach` characters before and after it, other matches included."""
    # No match is shorter than a@b.c, so that many neighbours fill the reach.
    near = reach // 5 + 1

    def spans(p: Column) -> Column:
        def make(end: Column, value: Column, i: Column) -> Column:
            before = F.right(F.concat(F.array_join(F.slice(p["left"], F.greatest(i - near, F.lit(0)) + 1, F.least(i, F.lit(near))), ""), F.right(F.get(p["gaps"], i), F.lit(reach + 1))), F.lit(reach + 1))
            after = F.left(F.concat(F.left(F.get(p["gaps"], i + 1), F.lit(reach + 1)), F.array_join(F.slice(p["right"], i + 2, F.lit(near)), "")), F.lit(reach + 1))
            # A word that the reach cuts in two is left out.
            before = _let(before, lambda x: F.when(F.length(x) > reach, F.regexp_replace(F.right(x, F.lit(reach)), r"^\S+", "")).otherwise(x))
            after = _let(after, lambda x: F.when(F.length(x) > reach, F.regexp_replace(F.left(x, F.lit(reach)), r"\S+$", "")).otherwise(x))
            entity = F.lower(value) if kind in ("email", "ip") else _digits(value)
            return F.struct(end - F.length(value), end, F.lit(KINDS.index(kind)), F.lit(kind), F.when(_valid(kind, value), entity), before, after).cast(_SPAN)

        return _placed(p, make)

    def with_sides(p: Column) -> Column:
        """Each match with the end of the text before it, and with the beginning of the text after it."""
        left = F.transform(p["found"], lambda m, i: F.concat(F.right(F.get(p["gaps"], i), F.lit(reach + 1)), m))
        right = F.transform(p["found"], lambda m, i: F.concat(m, F.left(F.get(p["gaps"], i + 1), F.lit(reach + 1))))
        return F.struct(p["found"].alias("found"), p["gaps"].alias("gaps"), left.alias("left"), right.alias("right"))

    pattern = PATTERNS[kind]
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    found = F.when(text.rlike(pattern), _let(_let(parts, with_sides), spans))
    return F.coalesce(F.filter(found, lambda s: s["entity"].isNotNull()), F.array().cast(f"array<{_SPAN}>"))


def _keyed(docs: DataFrame) -> DataFrame:
    """`(doc_id, text, key)`; rows with one key have equal spans."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(F.coalesce("doc_id", F.lit(-1)), text).alias("key"))


def _shape(term: Column) -> Column:
    """The general form of a term: its digits as 0; a term without digits has none."""
    return F.when(term.rlike("[1-9]"), F.concat(F.lit("#"), F.translate(term, "123456789", "000000000")))


def _with_shapes(terms: Column) -> Column:
    return _let(terms, lambda t: F.array_distinct(F.concat(t, F.filter(F.transform(t, _shape), lambda s: s.isNotNull()))))


def revealing_terms(docs: DataFrame, found: DataFrame, reach: int, threshold: float, support: int) -> DataFrame:
    """`(entity, term, general)`: terms that carry at least `threshold` of an entity's information.

    The corpus counts as windows of 2 * `reach` characters. Pointwise mutual
    information of entity and term, divided by the entity's own information, is
    0 for unrelated ones and 1 for a term that occurs only near the entity. A
    pair needs `support` different contexts, so copies of one text prove
    nothing. `general` is the term's general form, '' where that reveals too.
    """
    mention = found.select(F.explode("spans").alias("s")).select("s.entity", "s.before", "s.after")
    contexts = mention.groupBy("entity", "before", "after").agg(F.count("*").alias("n"))
    words = F.regexp_extract_all(F.lower(F.concat_ws("\n", "before", "after")), F.lit(_TERM), F.lit(0))
    near = contexts.select("entity", "n", F.explode(_with_shapes(words)).alias("term"))
    both = near.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts")).where(F.col("contexts") >= support)
    own = contexts.groupBy("entity").agg(F.sum("n").alias("own"), F.count("*").alias("contexts")).where(F.col("contexts") >= support).drop("contexts")
    spoken = docs.select(F.explode(F.split(F.lower("text"), _NO_TERM)).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    shapes = spoken.select(_shape(F.col("term")).alias("term"), "uses").where("term is not null").groupBy("term").agg(F.sum("uses").alias("uses"))
    windows = docs.agg((F.sum(F.length("text")) / (2 * reach)).alias("windows"))
    ratio = F.log(F.col("both") * F.col("windows") / (F.col("own") * F.greatest("uses", "both"))) / F.log(F.greatest(F.col("windows") / F.col("own"), F.lit(1.0 + 1e-9)))
    scored = both.join(own, "entity").join(spoken.unionByName(shapes), "term").crossJoin(F.broadcast(windows)).where(ratio >= threshold)
    scored = stored(scored.select("entity", "term"), "revealing-terms")
    reveals = scored.select("entity", F.col("term").alias("shape"), F.lit("").alias("bare"))
    terms = scored.where("term not like '#%'").withColumn("shape", _shape(F.col("term")))
    return terms.join(reveals, ["entity", "shape"], "left").select("entity", "term", F.coalesce("bare", F.substring("shape", 2, 1 << 30), F.lit("")).alias("general"))


def private_spans(docs: DataFrame, reach: int = 80, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """`(doc_id, key, spans)`: personal data and revealing terms of every text.

    `docs` holds `(doc_id, text)`; other columns are ignored. One row comes back
    for each row, repeated ones too. `spans` is sorted by start, then by the
    order of `KINDS`; starts and ends count characters, the end excluded, and
    `general` is what may stand in a span's place. Null and empty texts have
    none. `key` joins the spans back to `with_key(docs)`. A revealing term is
    found wherever it stands, also in texts without the entity.
    """
    keyed = _keyed(docs)
    spans = F.concat(*(_spans(F.col("text"), kind, reach) for kind in PATTERNS))
    found = stored(keyed.select("doc_id", "key", spans.alias("spans")), "personal-data")
    terms = revealing_terms(keyed, found, reach, threshold, support)

    # Stored first: Spark then knows that they are few.
    terms = stored(terms.groupBy("term").agg(F.min("general").alias("general")), "revealing-words")
    spoken = keyed.select("key", F.explode(F.array_distinct(F.split(F.lower("text"), _NO_TERM))).alias("term"))
    held = spoken.join(terms, "term").groupBy("key").agg(F.collect_set(F.struct("term", "general")).alias("terms"))
    # Stored for the same reason: only texts that hold such words then need to be sent on.
    held = stored(held, "revealing-word-holders")
    place = lambda end, w, _: F.struct((end - F.length(w)).alias("start"), end.alias("end"), F.lower(w).alias("term"))

    def marked(general: Column) -> Column:
        hits = F.filter(_matches(F.col("text"), _TERM, place), lambda w: F.map_contains_key(general, w["term"]))
        return F.transform(hits, lambda w: F.struct(w["start"], w["end"], F.lit(KINDS.index("term")), F.lit("term"), F.element_at(general, w["term"])).cast(_EXTRA))

    holders = keyed.join(held.select("key"), "key", "left_semi").join(held, "key").dropDuplicates(["key"])
    extra = holders.select("key", _let(F.map_from_entries("terms"), marked).alias("extra"))
    base = F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["rank"], s["kind"], F.concat(F.lit("["), s["kind"], F.lit("]"))).cast(_EXTRA))
    every = F.array_sort(F.concat(base, F.coalesce("extra", F.array().cast(f"array<{_EXTRA}>"))))
    # array_sort compares start, then end; spans of one start go by kind.
    by_kind = F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["general"].alias("general")))
    return found.join(extra, "key", "left").select("doc_id", "key", F.array_sort(by_kind).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The documents with personal data masked and revealing terms generalised or removed.

    All columns and rows stay. Where spans overlap, the first one's replacement
    stands for all. Options are those of `private_spans`.
    """
    spans = private_spans(docs, **options).where(F.size("spans") > 0).select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    key = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))

    def rewrite(x: Column) -> Column:
        spans, letters = x["spans"], x["letters"]

        def part(done: Column) -> Column:
            """Each span's replacement after the text since the spans before it."""
            since = lambda i: F.when(i > 0, F.get(done, i - 1)).otherwise(0)
            gap = lambda s, i: F.array_join(F.slice(letters, since(i) + 1, F.greatest(s["start"] - since(i), F.lit(0))), "")
            cut = F.transform(spans, lambda s, i: F.when((i > 0) & (s["start"] < since(i)), F.lit("")).otherwise(F.concat(gap(s, i), s["general"])))
            last = F.element_at(done, -1)
            return F.concat(F.array_join(cut, ""), F.array_join(F.slice(letters, last + 1, F.size(letters)), ""))

        return _let(running(F.transform(spans, lambda s: s["end"]), F.greatest), part)

    clean = _let(F.struct(F.col("_spans").alias("spans"), F.split("text", "").alias("letters")), rewrite)
    joined = docs.withColumn("_key", key).join(spans, "_key", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))).select(docs.columns)
