"""Records of the same work in two catalogues that share no ids.

Candidates share half of their title, ignoring case and punctuation, and their
author's words or a category path, so one typing error in a title loses none.
How often unrelated records agree follows from how often each value occurs; how
often related ones do is learned from the candidates by expectation
maximisation, over counts of the few possible patterns. An agreement on a rare
title counts more than one on a common title. A record's candidates then
compete: a link's probability is its weight among all that either record has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.typos import half_keys
from quire.operators.search import search_words
from quire.sources.tables import require_checkpoint_dir

_FIELDS = ("title", "author", "categories")
_START = {"title": (0.85, 0.1, 0.05), "author": (0.9, 0.05, 0.05), "categories": (0.9, 0.05, 0.05)}  # chances of each level in true links, before any learning
_COMPARED = ("title_key", "author_key", "paths")


def _comparable(records: DataFrame, name: str) -> DataFrame:
    """Titled records, one for each combination of the compared fields, with their number."""
    title = F.regexp_replace(F.lower("title"), r"[\s\p{Punct}]+", "")
    author = F.array_join(F.array_sort(search_words(F.col("author"))), " ")
    paths = F.array_sort(F.array_distinct(F.transform(F.filter(F.coalesce("categories", F.array()), lambda p: p.isNotNull()), lambda p: F.array_join(p, "\t", ""))))
    compared = records.select("asin", title.alias("title_key"), author.alias("author_key"), paths.alias("paths")).where("title_key != ''")
    grouped = compared.groupBy(*_COMPARED).agg(F.min("asin").alias("asin"), F.count("*").alias("n"))
    uses = compared.groupBy("title_key").agg(F.count("*").alias("uses"))
    return grouped.join(uses, "title_key").select(*(F.col(c).alias(f"{name}_{c}") for c in ("asin", "n", "uses", *_COMPARED)))


def _chance(one: DataFrame, two: DataFrame) -> tuple[list[list[float]], int]:
    """How often unrelated records reach each level of each field, and the larger catalogue's size."""
    sizes = [side.agg(F.sum(f"{name}_n")).first()[0] or 0 for side, name in ((one, "one"), (two, "two"))]
    equal = []
    for c in _COMPARED:
        counts = [side.groupBy(F.col(f"{name}_{c}").alias("v")).agg(F.sum(f"{name}_n").alias(name)) for side, name in ((one, "one"), (two, "two"))]
        known = F.col("v") != "" if c == "author_key" else F.lit(True)
        both = counts[0].join(counts[1], "v").where(known).agg(F.sum(F.col("one").cast("double") * F.col("two"))).first()[0]
        equal.append(max(both or 0, 1) / max(sizes[0] * sizes[1], 1))
    blank = [(side.where(f"{name}_author_key = ''").agg(F.sum(f"{name}_n")).first()[0] or 0) / max(size, 1) for side, name, size in ((one, "one", sizes[0]), (two, "two", sizes[1]))]
    middle = [equal[0], 1 - (1 - blank[0]) * (1 - blank[1]), equal[2]]
    return [[e, max(m, 1e-9), max(1 - e - m, 1e-3)] for e, m in zip(equal, middle)], max(sizes)


def _blocks(records: DataFrame, name: str) -> DataFrame:
    """Each record under every key of its title's halves, with its author and with each category path."""
    author = F.col(f"{name}_author_key")
    with_author = F.when(author != "", F.array(F.concat(F.lit("a"), author))).otherwise(F.array().cast("array<string>"))
    places = F.concat(with_author, F.transform(f"{name}_paths", lambda p: F.concat(F.lit("p"), p)))
    # Nothing but the title is left to compare.
    places = F.when(F.size(places) == 0, F.array(F.lit(""))).otherwise(places)
    halves = records.select("*", F.explode(half_keys(F.col(f"{name}_title_key"))).alias("half"))
    return halves.select("*", F.explode(places).alias("place")).select(f"{name}_asin", F.xxhash64("half", "place").alias("key"))


def _levels() -> dict[str, Column]:
    """Each field's agreement: 0 equal but for a typing error, 1 close or not known, 2 different."""
    title = F.when(F.levenshtein("one_title_key", "two_title_key", 1) >= 0, 0).when(F.levenshtein("one_title_key", "two_title_key", 3) >= 0, 1).otherwise(2)
    author = F.when((F.col("one_author_key") == "") | (F.col("two_author_key") == ""), 1).when(F.col("one_author_key") == F.col("two_author_key"), 0).otherwise(2)
    paths = F.when(F.col("one_paths") == F.col("two_paths"), 0).when(F.arrays_overlap("one_paths", "two_paths"), 1).otherwise(2)
    return {"title": title, "author": author, "categories": paths}


def learn_weights(patterns: dict[tuple[int, ...], int], wrong: list[list[float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The odds that a candidate with each pattern of agreement is a true link.

    `patterns` counts the candidates of each pattern, `wrong` holds the chances
    of each field's levels among unrelated records.
    """
    total = sum(patterns.values())
    right = [list(_START[f]) for f in _FIELDS]
    share = 0.5

    def odds(p: tuple[int, ...]) -> float:
        return share / (1 - share) * math.prod(right[i][v] / wrong[i][v] for i, v in enumerate(p))

    for _ in range(rounds):
        belief = {p: odds(p) / (1 + odds(p)) for p in patterns}
        true = sum(n * belief[p] for p, n in patterns.items())
        share = min(max(true / total, 0.01), 0.99)
        right = [[(sum(n * belief[p] for p, n in patterns.items() if p[i] == v) + 1) / (true + 3) for v in range(3)] for i in range(len(_FIELDS))]
    return {p: odds(p) for p in patterns}


def link_records(one: DataFrame, two: DataFrame, least: float = 0.6) -> DataFrame:
    """`(asin, other_asin, probability)`: records of `one` and `two` that describe one work.

    Both hold `asin`, `title`, `author` and `categories`. No record is in two
    links. Records without a title are not linked, nor are those that others of
    their own catalogue equal in all three fields.
    """
    require_checkpoint_dir(one.sparkSession)
    sides = [_comparable(one, "one").checkpoint(), _comparable(two, "two").checkpoint()]
    pairs = _blocks(sides[0], "one").join(_blocks(sides[1], "two"), "key").select("one_asin", "two_asin").distinct()
    levels = _levels()
    judged = pairs.join(sides[0], "one_asin").join(sides[1], "two_asin").select("one_asin", "two_asin", "one_n", "two_n", F.greatest("one_uses", "two_uses").alias("uses"), *(c.alias(f) for f, c in levels.items())).where("title < 2").checkpoint()
    patterns = {tuple(r[:3]): r[3] for r in judged.groupBy(*_FIELDS).count().collect()}  # at most 27
    if not patterns:
        return judged.select(F.col("one_asin").alias("asin"), F.col("two_asin").alias("other_asin"), F.lit(0.0).alias("probability"))
    wrong, size = _chance(*sides)
    weights = one.sparkSession.createDataFrame([(*p, w) for p, w in learn_weights(patterns, wrong).items()], "title int, author int, categories int, weight double")
    weighed = judged.join(F.broadcast(weights), list(_FIELDS)).withColumn("weight", F.col("weight") * wrong[0][0] * size / F.col("uses"))
    sums = [
        weighed.groupBy("one_asin").agg(F.sum(F.col("weight") * F.col("two_n")).alias("of_one"), F.max(F.struct("weight", "two_asin")).alias("best_two")),
        weighed.groupBy("two_asin").agg(F.sum(F.col("weight") * F.col("one_n")).alias("of_two"), F.max(F.struct("weight", "one_asin")).alias("best_one")),
    ]
    chance = F.col("weight") / (1 + F.greatest("of_one", "of_two"))
    mutual = (F.col("best_two.two_asin") == F.col("two_asin")) & (F.col("best_one.one_asin") == F.col("one_asin"))
    linked = weighed.where("one_n = 1 and two_n = 1").join(sums[0], "one_asin").join(sums[1], "two_asin").where(mutual)
    return linked.select(F.col("one_asin").alias("asin"), F.col("two_asin").alias("other_asin"), chance.alias("probability")).where(F.col("probability") >= least)


def merge_catalogues(one: DataFrame, two: DataFrame, links: DataFrame) -> DataFrame:
    """Both catalogues with one record for each work: a linked record fills the gaps of its partner.

    Works that only `two` has keep their id there. `other_asin` names the partner.
    """
    columns = [c for c in one.columns if c != "asin"]
    partner = two.select(F.col("asin").alias("other_asin"), *(F.col(c).alias(f"other_{c}") for c in columns))
    both = one.join(links.select("asin", "other_asin"), "asin", "left").join(partner, "other_asin", "left")
    filled = both.select("asin", "other_asin", *(F.coalesce(c, f"other_{c}").alias(c) for c in columns))
    alone = two.join(links.select(F.col("other_asin").alias("asin")), "asin", "left_anti")
    return filled.unionByName(alone.select("asin", F.lit(None).cast("string").alias("other_asin"), *columns))
