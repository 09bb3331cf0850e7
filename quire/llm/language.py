"""Language identification by interpolated Kneser-Ney character models.

Each language has a four-character model of its words, trained on every
labelled document. Spark gathers all counts, and keeps them in parts that a task
can hold, so models can be of any size. Smoothed probabilities lie in sorted
arrays of packed character codes, 16 bits a character. A text gets the
language with the lowest cross-entropy a character.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.words import Words, split_words
from quire.sources.tables import work_dir

ORDER = 4
_START, _END = 1, 2
_CHAR = np.uint64(16)


@cache
def _letter_table() -> np.ndarray:
    """Whether each character is a letter or a mark on one; planes beyond the third hold none."""
    return np.array([category(chr(i))[0] in "LM" for i in range(0x40000)] + [False])


def letters(data: np.ndarray) -> np.ndarray:
    """Words are runs of a-z and of other scripts' letters and marks."""
    out = (data - np.uint8(97)) < 26
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead] & (0x7F >> size)
    code = code.astype(np.int64)
    for i in (1, 2, 3):
        more = size > i
        code[more] = (code[more] << 6) | (data[lead[more] + i] & 63)
    known = _letter_table()[np.minimum(code, 0x40000)]
    for i in range(4):
        out[lead[known & (size > i)] + i] = True
    return out


def word_grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed character grams of the distinct words: (grams, word of each gram, distinct word of each word)."""
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    if not len(first):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, which
    before = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)
    data = words.data[at]
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    char = data[lead].astype(np.uint64)
    high = np.flatnonzero(char > 127)
    if len(high):
        # Up to three further bytes; a character beyond 16 bits keeps its low ones.
        length = np.diff(np.append(lead, len(data)))[high]
        code = char[high] & np.where(length == 2, 31, np.where(length == 3, 15, 7)).astype(np.uint64)
        for i in (1, 2, 3):
            more = length > i
            code[more] = (code[more] << np.uint64(6)) | (data[lead[high[more]] + i] & 63).astype(np.uint64)
        char[high] = code & np.uint64(0xFFFF)
    word = np.searchsorted(before, lead, "right") - 1
    chars = np.bincount(word, minlength=len(first))
    # Each word as start, start, start, its characters, end.
    offsets = np.concatenate([[0], np.cumsum(chars + ORDER)])
    padded = np.full(offsets[-1], _START, np.uint64)
    padded[offsets[1:] - 1] = _END
    rank = np.arange(len(char)) - np.repeat(np.concatenate([[0], np.cumsum(chars)[:-1]]), chars)
    padded[offsets[word] + ORDER - 1 + rank] = char
    packed = padded[: 1 - ORDER].copy()
    for i in range(1, ORDER):
        packed = (packed << _CHAR) | padded[i : len(padded) - ORDER + 1 + i]
    owner = np.repeat(np.arange(len(first)), chars + ORDER)
    keep = np.flatnonzero(owner[: len(packed)] == owner[ORDER - 1 :])
    return packed[keep], owner[keep], which


def _total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, counts, len(keys)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """`(lang, gram, n)` over all documents `(lang, text)` whose language is known."""

    def run(batches):
        seen: dict[str, list] = {}
        held = 0
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(False)
            for words in split_words(pc.utf8_lower(batch.column(1)), letters, False):
                grams, owner, which = word_grams(words)
                own = codes[words.first + words.docs]
                for code in np.unique(own):
                    times = np.bincount(which[own == code], minlength=owner[-1] + 1)[owner]
                    part = _total(grams[times > 0], times[times > 0])
                    seen.setdefault(names[code], []).append(part)
                    held += len(part[0])
                if held > 4_000_000:
                    seen = {k: [_total(*map(np.concatenate, zip(*v)))] for k, v in seen.items()}
                    held = sum(len(v[0][0]) for v in seen.values())
                    if held > 2_000_000:
                        yield from _count_rows(seen)
                        seen, held = {}, 0
        yield from _count_rows(seen)

    counts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _count_rows(seen: dict[str, list]):
    for lang, parts in seen.items():
        keys, counts = _total(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, values = table
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, values[at]


def _discount(once: int, twice: int) -> float:
    return once / (once + 2 * twice) if once and twice else 0.5


@dataclass
class Overall:
    """What every part of one language's model needs to know of the whole."""

    discounts: list[float]  # by order from 1
    endings: tuple[np.ndarray, np.ndarray]  # characters, and how many different ones each follows


@dataclass
class KneserNey:
    """Log probabilities of one language, by order from 1 to `ORDER`."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]  # by context

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, overall: Overall | None = None) -> KneserNey:
        """Interpolated smoothing: lower orders count the different grams that end in theirs.

        With `overall`, the grams are one part of a model: all that have certain
        characters in the last place but one.
        """
        levels = [_total(keys, counts)]
        for order in range(ORDER - 1, 0, -1):
            ends = levels[0][0] & np.uint64((1 << 16 * order) - 1)
            levels.insert(0, _total(ends, np.ones(len(ends))))
        discounts = [_discount((n == 1).sum(), (n == 2).sum()) for _, n in levels]
        if overall:
            discounts, levels[0] = overall.discounts, overall.endings
        grams, backoffs, lower = [], [], None
        for order, (keys, counts) in enumerate(levels, 1):
            discount = discounts[order - 1]
            contexts, which = np.unique(keys >> _CHAR, return_inverse=True)
            total, kinds = np.bincount(which, counts), np.bincount(which)
            rest = discount * kinds / total
            below = 1 / 65536 if lower is None else np.exp(_find(lower, keys & np.uint64((1 << 16 * (order - 1)) - 1))[1])
            lower = keys, np.log((counts - discount) / total[which] + rest[which] * below)
            grams.append(lower)
            backoffs.append((contexts, np.log(rest)))
        return cls(grams, backoffs)

    def log_prob(self, keys: np.ndarray) -> np.ndarray:
        """Of each packed gram, its last character given those before."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        for order in range(ORDER, 0, -1):
            found, value = _find(self.grams[order - 1], keys)
            out[left[found]] += value[found]
            left, keys = left[~found], keys[~found]
            if not len(left):
                return out
            known, rest = _find(self.backoffs[order - 1], keys >> _CHAR)
            out[left[known]] += rest[known]
            keys = keys & np.uint64((1 << 16 * (order - 1)) - 1)
        out[left] -= np.log(65536)
        return out


@dataclass
class LanguageModels:
    """All grams of all languages, stored in parts by their last character but one."""

    names: list[str]
    overall: list[Overall]
    counts: DataFrame  # (lang, gram, n, part)
    bounds: np.ndarray  # first character of each part
    limits: np.ndarray | None = None  # highest accepted cross-entropy of each language

    def part(self, i: int) -> list[KneserNey]:
        """Each language's model of the grams in one part."""
        rows = self.counts.where(F.col("part") == i).select("lang", "gram", "n").toArrow()
        langs = rows["lang"].combine_chunks().dictionary_encode()
        places = {x: k for k, x in enumerate(langs.dictionary.to_pylist())}
        which, keys, n = langs.indices.to_numpy(), rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        chosen = [which == places.get(x, -1) for x in self.names]
        return [KneserNey.fit(keys[c], n[c], o) for c, o in zip(chosen, self.overall)]


def _before_last(gram):
    return F.shiftright(gram, 16).bitwiseAND(0xFFFF)


def train_languages(docs: DataFrame, part_grams: int = 4_000_000) -> LanguageModels:
    """One model for each value of `lang`, counted over all of `docs`.

    Rows with a null language or text are left out. Every gram is kept, so a
    language's model depends on its own texts only. Parts hold about
    `part_grams` grams, or all with one character in the last place but one.
    Without any training text there is no model, and every text is `und`.
    """
    counts = stored(gram_counts(docs), "language-grams")
    level, rare = counts, []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            ends = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
            level = level.select("lang", ends.alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n"))
        found = level.groupBy("lang").agg(F.sum((F.col("n") == 1).cast("long")), F.sum((F.col("n") == 2).cast("long"))).collect()
        rare.insert(0, {lang: _discount(once, twice) for lang, once, twice in found})
    endings: dict[str, list] = {}
    for lang, gram, n in level.collect():
        endings.setdefault(lang, []).append((gram, n))
    names = sorted(endings)
    overall = [Overall([r[x] for r in rare], _total(*np.array(endings[x]).T.astype(np.uint64))) for x in names]
    bounds, held = [0], 0
    for char, n in sorted(map(tuple, counts.groupBy(_before_last("gram")).count().collect())):
        if held and held + n > part_grams:
            bounds.append(char)
            held = 0
        held += n
    part = F.lit(0)
    for i, char in enumerate(bounds[1:], 1):
        part = F.when(_before_last("gram") >= char, i).otherwise(part)
    path = work_dir(docs.sparkSession, "language-models")
    counts.withColumn("part", part).write.partitionBy("part").parquet(path)
    kept = docs.sparkSession.read.schema("lang string, gram long, n long, part int").parquet(path)
    return LanguageModels(names, overall, kept, np.array(bounds))


def identify_language(docs: DataFrame, models: LanguageModels, doc_id: str = "doc_id") -> DataFrame:
    """`(doc_id, lang_pred, score, entropy)` of every text.

    The language with the lowest cross-entropy a character wins; ties go to the
    first name. `score` is its share of the likelihood, taken over at most 50
    characters so that long texts don't all score 1. A null text, one without
    letters, and one above its language's limit (see `calibrate_rejection`)
    get `und` with score 0. The texts are read once for each part of the models.
    """
    spark = docs.sparkSession
    names, limits, bounds = models.names, models.limits, models.bounds

    def losses(shared, part):
        """Batches' first columns with each text's losses, number of characters, and whether it has letters."""

        def run(batches):
            for batch in batches:
                lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(False)
                for words in split_words(pc.utf8_lower(batch.column(1)), letters, False):
                    n = len(words.offsets) - 1
                    loss, size = _losses(words, shared.value, bounds, part)
                    yield batch.column(0).slice(words.first, n), loss, size, lettered[words.first : words.first + n]

        return run

    def decided(ids, loss, size, lettered):
        if not names:
            loss, lettered = np.zeros((len(ids), 1)), np.zeros(len(ids), bool)
        loss = loss / np.maximum(size, 1)[:, None]
        best = loss.argmin(1)
        least = loss[np.arange(len(ids)), best]
        score = 1 / np.exp((least[:, None] - loss) * np.minimum(size, 50)[:, None]).sum(1)
        known = lettered if limits is None or not names else lettered & (least <= limits[best])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(least)],
            ["doc_id", "lang_pred", "score", "entropy"],
        )

    schema = "doc_id long, lang_pred string, score double, entropy double"
    rows = docs.select(F.col(doc_id).alias("doc_id"), "text")
    if len(bounds) == 1:
        one = losses(spark.sparkContext.broadcast(models.part(0)), 0)
        return rows.mapInArrow(lambda batches: (decided(*x) for x in one(batches)), schema)

    def packed(one, part):
        def run(batches):
            for keys, loss, size, lettered in one(batches):
                values = np.column_stack([loss, size, lettered]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([keys, pa.array([part] * len(keys), pa.int32()), pa.array([v.tobytes() for v in values], pa.binary())], ["key", "part", "found"])

        return run

    def summed(batches):
        for batch in batches:
            if len(batch):
                found = np.array([np.sum([np.frombuffer(x["found"]) for x in sorted(parts, key=lambda x: x["part"])], 0) for parts in batch.column(1).to_pylist()])
                yield decided(batch.column(0), found[:, :-2], found[:, -2] / len(bounds), found[:, -1] > 0)

    # Equal texts have equal losses, so the parts' findings meet by text.
    key = F.md5(F.coalesce("text", F.lit("")))
    each = None
    for i in range(len(bounds)):
        one = packed(losses(spark.sparkContext.broadcast(models.part(i)), i), i)
        found = rows.select(key.alias("key"), "text").mapInArrow(one, "key string, part int, found binary")
        each = found if each is None else each.unionByName(found)
    whole = each.groupBy("key", "part").agg(F.max("found").alias("found")).groupBy("key").agg(F.collect_list(F.struct("part", "found")).alias("parts"))
    return rows.select("doc_id", key.alias("key")).join(whole, "key").select("doc_id", "parts").mapInArrow(summed, schema)


def _losses(words: Words, models: list[KneserNey], bounds: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's loss under each model from the grams of one part, and its number of characters."""
    n = len(words.offsets) - 1
    grams, owner, which = word_grams(words)
    distinct, at = np.unique(grams, return_inverse=True)
    docs, kinds = words.docs, int(which.max()) + 1 if len(which) else 0
    size = np.bincount(docs, np.bincount(owner, minlength=kinds)[which], n)
    own = np.searchsorted(bounds, ((distinct >> _CHAR) & np.uint64(0xFFFF)).astype(np.int64), "right") - 1 == part
    loss = []
    for m in models:
        value = np.zeros(len(distinct))
        value[own] = -m.log_prob(distinct[own])
        loss.append(np.bincount(docs, np.bincount(owner, value[at], kinds)[which], n))
    return np.array(loss).reshape(len(models), n).T, size


def calibrate_rejection(docs: DataFrame, models: LanguageModels, spread: float = 6.0) -> LanguageModels:
    """Set each language's limit from texts known to be in a learned language.

    A text is later rejected when its cross-entropy lies more than `spread`
    standard deviations above the mean of its predicted language.
    """
    found = identify_language(docs, replace(models, limits=None))
    rows = {r[0]: r[1] + spread * (r[2] or 0) for r in found.where("lang_pred != 'und'").groupBy("lang_pred").agg(F.avg("entropy"), F.stddev("entropy")).collect()}
    return replace(models, limits=np.array([rows.get(x, np.inf) for x in models.names]))
