"""Text operators against plain Python on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import decontaminate, near_copies, periodic, private_data, quality, recurring, repeats, toxicity
from quire.llm import language as lang

ODD = [None, "", " \n\t ", "one", "Two words", "é ß 漢字 🦙", "a\x0bb\x1cc"]


def _texts(seed: int) -> list[str | None]:
    """Made-up texts with exact copies, near copies, repeats and shared passages."""
    rng = random.Random(seed)

    def some(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    passage, base = some(30), some(60)
    out = [*ODD, " ".join(base), " ".join(base), "a " * 300]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "w1"])
        out.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    for _ in range(25):
        words = some(rng.randrange(5, 120))
        at = rng.randrange(len(words))
        out.append(" ".join(words[:at] + passage[: rng.randrange(31)] + words[at:]))
    rng.shuffle(out)
    return out


def _frame(spark, texts):
    rows = [(i * 3, "clash", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, node string, text string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("size", "percent", "frequent"), [(4, 85, 32), (5, 80, 2), (2, 60, 2)])
def test_near_copies_match_all_pairs(spark, monkeypatch, size, percent, frequent):
    monkeypatch.setattr(near_copies, "_FREQUENT", frequent)
    monkeypatch.setattr(near_copies, "_TILE", 8)
    texts = _texts(size)
    sets = []
    for t in texts:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    links = [sum(i != j and bool(a and b) and 100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_copies.similar_documents(_frame(spark, texts), size, percent).collect()}
    assert got == {i * 3: (len(s), label[i] * 3, links[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(sets) - 5


def test_similar_sets_share_an_index_entry():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n, percent = int(rng.integers(2, 200)), int(rng.choice([60, 80, 85]))
        a = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        b = a[: -(-n * percent // 100)]
        frequent = np.sort(rng.permutation(a)[: rng.integers(0, n + 1)])
        found = [near_copies.entries(np.sort(x), frequent, percent) for x in (a, b)]
        assert np.intersect1d(*found).size


@pytest.mark.parametrize("held", [1_000_000, 50])
def test_later_copies_are_removed(spark, monkeypatch, held):
    monkeypatch.setattr(recurring, "_HELD", held)
    texts = _texts(7)
    seen, expected, kept_texts = set(), {}, {}
    for i, t in enumerate(texts):
        words = _words(t)
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            key = tuple(words[j : j + 20])
            if key in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i * 3] = len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()
        if kept or not any(gone):
            kept_texts[i * 3] = kept.split(), any(gone) or t
    docs = _frame(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in repeats.kept_words(docs).collect()} == expected
    left = {r.doc_id: r.text for r in repeats.without_copies(docs).collect()}
    assert left.keys() == kept_texts.keys()
    for i, (words, whole) in kept_texts.items():
        assert (left[i] or "").split() == words
        assert whole is True or left[i] == whole


@pytest.mark.parametrize("parts", [1, 4])
def test_a_row_stored_twice_keeps_its_text(spark, parts):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, text), (5, text), (7, other), (7, "x " + text), (None, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeats.kept_words(docs).collect())
    assert removed == [(0, 41, 40), (5, 40, 0), (5, 40, 0), (7, 40, 0), (7, 41, 40)]
    left = sorted((r.doc_id or 0, r.text) for r in repeats.without_copies(docs).collect())
    assert left == [(0, "end"), (5, text), (5, text), (7, other), (7, "x")]
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == [(5, text), (7, other)]


@pytest.mark.parametrize("block_bytes", [16_000_000, 300])
def test_benchmark_overlap_matches_search(spark, block_bytes):
    texts = _texts(3)
    items = [(1, "gone", " ".join(_words(texts[20])[:25])), (12, "x", "Two: words!"), (3, "x", None), (4, "x", "..."), (5, "x", texts[30]), (None, "x", "one"), (12, "x", "漢字 🦙")]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = {}
    for i, t in enumerate(texts):
        own, hit, found = words(t), set(), set()
        for item, _, text in items:
            w = words(text)
            size = min(10, len(w))
            windows = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} if w else set()
            for j in range(len(own) - size + 1):
                if tuple(own[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add("" if item is None else str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i * 3] = len(own), len(hit), len(found), digest, bool(hit)
    bench = spark.createDataFrame(items, "item_id long, doc_id string, text string")
    got = decontaminate.benchmark_overlap(_frame(spark, texts), bench, block_bytes=block_bytes)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_benchmark_text_is_dropped_by_row(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (2, item), (2, "fine"), (3, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (2, "fine"), (3, None)}


def _held_out(spark, data_root, label):
    base = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return docs.where("doc_id % 4 != 1"), docs.where("doc_id % 4 = 1"), labels, {r.doc_id: r[label] for r in labels.collect()}


def test_quality_on_held_out_documents(spark, data_root):
    train, rest, labels, truth = _held_out(spark, data_root, "quality")
    model = quality.train_quality(train, labels)
    rows = [(r.quality_score >= 0.3, truth[r.doc_id]) for r in quality.score_quality(rest, model).collect() if r.doc_id in truth]
    assert sum(a == b for a, b in rows) / len(rows) > 0.98
    odd = quality.score_quality(_frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.quality_score <= 1 for r in odd)


def test_toxicity_on_held_out_documents(spark, data_root):
    train, rest, labels, truth = _held_out(spark, data_root, "toxic")
    model = toxicity.train_toxicity(train, labels)
    rows = [(r.score >= 0.3, truth[r.doc_id]) for r in toxicity.score_toxicity(rest, model).collect() if r.doc_id in truth]
    assert sum(a for a, b in rows if b) / sum(b for _, b in rows) > 0.75
    assert sum(a for a, b in rows if not b) / len(rows) < 0.02
    assert len(toxicity.score_toxicity(_frame(spark, ODD), model).collect()) == len(ODD)


def test_word_order_decides_how_a_clause_is_read():
    # Made-up insults and threats.
    stems = dict.fromkeys(("moron", "hurt"), 1.0)
    texts = ["You moron, not now", "Not a moron, you know", "he said: moron", "moron, he said", "I will hurt you", "moron.", None]
    words = next(toxicity.split_words(toxicity.pa.array(texts), toxicity._word, True))
    found = {int(d): label for d, label, _ in toxicity._Matcher(stems).clauses(words)}
    labels = {i: state for state, i in toxicity._LABELS.items()}
    # The side on which someone is addressed; negated and reported before the head.
    assert [labels[found[i]] for i in range(6)] == [(1, False, False), (2, True, False), (1, False, True), (2, False, False), (2, False, False), (0, False, False)]
    assert 6 not in found


def test_word_order_changes_the_score(spark):
    # Made-up texts: only unnegated insults are marked as toxic.
    texts = [f"w{i} you moron not w{i}" if i % 2 else f"w{i} not you moron w{i}" for i in range(400)]
    model = toxicity.ToxicityModel({"moron": 6.0})
    known = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "y int, text string")
    model.weights = toxicity._fit(known, model)
    scores = [r.score for r in toxicity.score_toxicity(_frame(spark, ["you moron not", "not you moron", None]), model).collect()]
    assert scores[0] > 0.8 and scores[1] < 0.2


def test_contamination_does_not_depend_on_blocks_or_ids(spark):
    rng = random.Random(9)
    items = [" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in (30, 30, 12, 3, 10)]
    texts = ["a b " + items[0] + " c", items[1] + " " + items[2], items[3], "clean words only", None, items[0], items[0]]
    ids = [1, 1, None, None, 2, 3, 3]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    whole = decontaminate.benchmark_overlap(docs, bench).collect()
    parts = decontaminate.benchmark_overlap(docs, bench, block_bytes=40).collect()
    assert sorted(map(str, whole)) == sorted(map(str, parts)) and len(whole) == 7
    assert decontaminate.benchmark_overlap(docs, bench.limit(0)).where("contaminated").count() == 0


def test_automaton_finds_what_was_not_confirmed_itself(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [" ".join(f"{passage} x{i}{j}" for j in range(5)) for i in range(2)]
    found = {r.doc_id: r for r in repeats.kept_words(_frame(spark, texts)).collect()}
    assert [found[i * 3].n_removed for i in range(2)] == [100, 125]



def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    models = lang.train_languages(docs.where("doc_id % 4 != 1"))
    rest = docs.where("doc_id % 4 = 1")
    rows = lang.identify_language(rest, models).join(rest, "doc_id").select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in rows) / len(rows) > 0.96
    odd = {r.doc_id: r.lang_pred for r in lang.identify_language(_frame(spark, [*ODD, "123 !"]), models).collect()}
    assert [odd[i * 3] == "und" for i in range(8)] == [True, True, True, False, False, False, False, True]
    strict = lang.calibrate_rejection(docs.where("doc_id % 4 != 1"), models)
    foreign = _frame(spark, ["Γρήγορη καφέ αλεπού πηδάει πάνω από τον σκύλο"] * 2)
    assert {r.lang_pred for r in lang.identify_language(foreign, strict).collect()} == {"und"}


def test_a_rare_language_keeps_its_model_beside_a_large_one(spark):
    rows = [(1, "large", "ab " * 3_000_000), (2, "rare", "xyz uvw"), (3, "other", "abba xylo"), (4, None, None), (4, None, "uvw")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = []
    for part_grams in (4_000_000, 5):
        models = lang.train_languages(docs, part_grams)
        found.append(sorted(map(tuple, lang.identify_language(docs, models).collect())))
    assert len(models.bounds) > 2
    assert [r[:2] for r in found[0]] == [(1, "large"), (2, "rare"), (3, "other"), (4, "rare"), (4, "und")]
    for one, many in zip(*found):
        assert one[:2] == many[:2] and one[2:] == pytest.approx(many[2:])


def test_smoothed_probabilities_sum_to_one():
    words = next(lang.split_words(lang.pa.array(["abab aba bab abba baab"]), lang.letters, False))
    grams, owner, which = lang.word_grams(words)
    model = lang.KneserNey.fit(grams, np.bincount(which)[owner])
    for context in np.unique(grams >> np.uint64(16)):
        every = (context << np.uint64(16)) | np.arange(65536, dtype=np.uint64)
        assert np.exp(model.log_prob(every)).sum() == pytest.approx(1, abs=1e-6)


def _plain_model(texts: list[str]):
    """Kneser-Ney from dictionaries: the probability of a character after up to three others."""
    counts = [Counter(g for t in texts for g in _plain_grams(t))]
    for _ in range(3):
        counts.insert(0, Counter(g[1:] for g in counts[0]))

    def prob(gram: str) -> float:
        if not gram:
            return 1 / 65536
        level = counts[len(gram) - 1]
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return prob(gram[1:])
        once, twice = (sum(n == k for n in level.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        return (max(level[gram] - discount, 0) + discount * len(after) * prob(gram[1:])) / sum(after)

    return prob


def _plain_grams(text: str) -> list[str]:
    words = ["\1\1\1" + w + "\2" for w in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    return [w[i : i + 4] for w in words for i in range(len(w) - 3)]


def test_language_matches_a_plain_model_in_every_script(spark):
    known = {
        "english": ["The cat sat on the mat.", "“That” hat — 5 € a piece ☺"],
        "greek": ["Η γάτα κάθισε στο χαλί", "το καπέλο"],
        "tamazight": ["ⴰⵣⵓⵍ ⴰⵎⴰⴹⴰⵍ", "ⵜⴰⵎⴰⵣⵉⵖⵜ ⴷ ⵜⵓⵜⵍⴰⵢⵜ"],
        "fulah": ["𞤢𞤣𞤤𞤢𞤥 𞤨𞤵𞤤𞤢𞤪", "𞤨𞤵𞤤𞤢𞤪"],
    }
    rows = [(i, name, t) for i, (name, t) in enumerate((n, t) for n, ts in known.items() for t in ts)]
    models = lang.train_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    texts = ["that cat, the hat", "γάτα και καπέλο", "ⴰⵣⵓⵍ ⵜⴰⵎⴰⵣⵉⵖⵜ", "𞤨𞤵𞤤𞤢𞤪 𞤢𞤣", "ça ⴰⵣ", "☺ 5 €"]
    found = {r.doc_id // 3: r for r in lang.identify_language(_frame(spark, texts), models).collect()}
    plain = {name: _plain_model(ts) for name, ts in known.items()}
    for i, text in enumerate(texts[:-1]):
        grams = _plain_grams(text)
        losses = {name: -sum(math.log(prob(g)) for g in grams) / len(grams) for name, prob in plain.items()}
        best = min(losses, key=losses.get)
        assert (found[i].lang_pred, found[i].entropy) == (best, pytest.approx(losses[best]))
    assert [found[i].lang_pred for i in range(6)][:4] == list(known) and found[5].lang_pred == "und"


def _plain_statistics(text: str | None) -> list[float]:
    words = [w.encode() for w in _words(text)]
    count, chars = len(words), b"".join(words)
    lines = (text or "").count("\n") + 1

    def odds(part: int, whole: int) -> float:
        return math.log((part + 0.5) / (whole - part + 0.5))

    def number(pattern: bytes, data: bytes) -> int:
        return len(re.findall(pattern, data))

    letter, symbol = rb"[A-Za-z\x80-\xff]", rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"
    return [
        math.log1p(count), math.log1p(len(chars) / max(count, 1)),
        odds(number(rb"[A-Z]", chars), len(chars)), odds(number(symbol, chars), len(chars)),
        odds(number(rb"[0-9]", chars), len(chars)), odds(number(rb"[\x80-\xff]", chars), len(chars)),
        odds(sum(not re.match(letter, w) for w in words), count), odds(sum(bool(re.match(symbol, w[-1:])) for w in words), count),
        odds(sum(a == b for a, b in zip(words, words[1:])), count), odds(len(set(words)), count),
        odds(max(Counter(words).values(), default=0), count), math.log1p(count / lines),
    ]


def test_quality_matches_plain_densities(spark):
    """Against Gaussian densities from inverses and determinants, without cached factors."""
    rng = random.Random(8)
    good = [" ".join(rng.choice(["The", "cat", "sat,", "then", "it", "slept.", "été", "(so)"]) for _ in range(rng.randrange(5, 60))) for _ in range(20)]
    bad = ["\n".join(rng.choice(["BUY", "now!!!", "$$$", "99", "<b>", "now!!!", "@x"]) for _ in range(rng.randrange(2, 30))) for _ in range(15)]
    texts = [*good, *bad, *ODD]
    docs = _frame(spark, texts)
    labels = spark.createDataFrame([(i * 3, int(i < 20)) for i in range(35)] + [(0, 1), (None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    found = {r.doc_id // 3: r.quality_score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    x = np.array([_plain_statistics(t) for t in texts])
    logs = []
    for rows in (x[20:35], x[:20]):
        cov = np.cov(rows.T, bias=True)
        cov = 0.95 * cov + (0.05 * np.trace(cov) / len(cov) + 1e-6) * np.eye(len(cov))
        away = x - rows.mean(0)
        density = -0.5 * (np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away) + np.linalg.slogdet(cov)[1])
        logs.append(math.log((len(rows) + 1) / 37) + 0.5 * density)
    expected = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    assert [found[i] for i in range(len(texts))] == pytest.approx(expected.tolist(), abs=1e-6)
    assert min(expected[:20]) > 0.9 and max(expected[20:35]) < 0.1


def test_empty_table_of_documents(spark):
    none = _frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    results = [
        near_copies.similar_documents(none), repeats.kept_words(none), repeats.without_copies(none),
        quality.score_quality(none, quality.train_quality(none, labels)), toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
        lang.identify_language(none, lang.train_languages(none.withColumn("lang", F.lit("en")))), decontaminate.benchmark_overlap(none, items),
        private_data.private_spans(none), periodic.periodic_runs(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_revealing_words_are_found_everywhere(spark):
    # The addresses are made up for the test. Another one stands between Bob's and the word that gives Bob away.
    rows = [(i, f"zorblat a{i}@x.example bob@x.example") for i in range(5)]
    rows += [(5, "nothing " * 40 + "Zorblat"), (6, "other words " * 2000)]
    spans = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.found for r in spans.select("doc_id", private_data.span_list("spans").alias("found")).collect()}
    assert found[5] == "term:320:327" and found[6] == ""
    assert found[0].startswith("term:0:7,email:8:20,") and "email:21:34" in found[0]
