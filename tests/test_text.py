"""Tokens, vocabulary and TF-IDF: hand-made rows, Spark ML parity, whole-table brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, Tokenizer
from pyspark.sql import functions as F

from quire.functions import review_length, review_tokens
from quire.operators import text as tx
from quire.plans import text as text_plans
from quire.sources.tables import read_table, work_dir

ROWS = [
    (0, "B1", "good good book"),
    (1, "B1", "Good  read"),
    (2, "B2", None),
    (3, "B2", "bad book "),
    (4, "03", "book"),
    (5, "B4", "good, book"),
]


def _reviews(spark, rows=ROWS):
    return spark.createDataFrame(rows, "idx long, asin string, reviewText string")


def test_tokenizer_edges(spark):
    cases = {
        "": [""],
        " ": [],
        " a": ["", "a"],
        "A  b ": ["a", "", "b"],
        "a\nb\tc": ["a", "b", "c"],
        "x y": ["x y"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.toks for r in df.select("t", review_tokens("t").alias("toks")).collect()}
    assert got == cases
    lengths = {"": 1, " ": 2, " a": 2, "A  b ": 4, "a\nb\tc": 1}
    df = spark.createDataFrame([(k,) for k in lengths] + [(None,)], "t string")
    got = {r.t: r.n for r in df.select("t", review_length("t").alias("n")).collect()}
    assert got == {**lengths, None: 0}


def test_weights_of_hand_made_rows(spark):
    corpus = tx.build_corpus(_reviews(spark), work_dir(spark, "terms"))
    scored = tx.score_terms(corpus.tf, tx.fit_tfidf(corpus))
    got = {
        (r.idx, r.term): round(r.tfidf, 6)
        for r in scored.join(corpus.docs, "_doc").select("idx", "term", "tfidf").collect()
    }
    assert got == {
        (0, "good"): 1.694596,
        (0, "book"): 0.336472,
        (1, "good"): 0.847298,
        (1, ""): 0.847298,
        (1, "read"): 1.252763,
        (2, ""): 0.847298,
        (3, "book"): 0.336472,
        (3, "bad"): 1.252763,
        (4, "book"): 0.336472,
        (5, "book"): 0.336472,
        (5, "good,"): 1.252763,
    }


def test_vocabulary_cap_keeps_the_most_frequent(spark):
    corpus = tx.build_corpus(_reviews(spark), work_dir(spark, "terms"))
    vocab = tx.rank_vocabulary(tx.term_totals(corpus.tf), vocab_size=3)
    assert [(r.term, r.rank) for r in vocab.orderBy("rank").collect()] == [
        ("book", 1),
        ("good", 2),
        ("", 3),
    ]


def test_matches_spark_ml_on_stored_reviews(spark, data_root):
    reviews = read_table(spark, f"{data_root}/sf0.001", "reviews")
    docs = tx.with_doc_id(reviews).select(
        "_doc", F.coalesce("reviewText", F.lit("")).alias("text")
    )
    tokens = Tokenizer(inputCol="text", outputCol="words").transform(docs)
    cv = CountVectorizer(inputCol="words", outputCol="tf").fit(tokens)
    counted = cv.transform(tokens)
    idf = IDF(inputCol="tf", outputCol="w").fit(counted)
    vocab = cv.vocabulary
    ml = {}
    for r in idf.transform(counted).select("_doc", "w").collect():
        for i, v in zip(r.w.indices, r.w.values):
            ml[(r._doc, vocab[i])] = round(float(v), 6)
    corpus = tx.build_corpus(reviews, work_dir(spark, "terms"))
    ours = {
        (r._doc, r.term): round(r.tfidf, 6)
        for r in tx.score_terms(corpus.tf, tx.fit_tfidf(corpus)).collect()
    }
    assert ours == ml


def _python_tokens(text):
    t = (text or "").lower()
    if re.fullmatch(r"[ \t\n\x0b\f\r]+", t):
        return []
    return re.split(r"[ \t\n\x0b\f\r]", re.sub(r"[ \t\n\x0b\f\r]+$", "", t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_strings_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = read_table(spark, base, "reviews").select(
        "reviewerID", "asin", "reviewTime", "reviewText"
    ).collect()
    docs = [Counter(_python_tokens(r.reviewText)) for r in rows]
    total, df = Counter(), Counter()
    for d in docs:
        total.update(d)
        df.update(d.keys())
    order = sorted(total, key=lambda t: (-total[t], t))
    rank = {t: i for i, t in enumerate(order)}
    n = len(docs)
    expected = []
    for r, d in zip(rows, docs):
        pairs = [(t, d[t] * math.log((n + 1) / (df[t] + 1))) for t in sorted(d, key=rank.get)]
        expected.append(((r.reviewerID or "", r.asin, r.reviewTime), pairs))
    got = [
        ((r.reviewerID or "", r.asin, r.reviewTime), _parse_weights(r.tfidf))
        for r in text_plans.tfidf_export(spark, base).collect()
    ]
    expected.sort(key=lambda x: (x[0], [t for t, _ in x[1]]))
    got.sort(key=lambda x: (x[0], [t for t, _ in x[1]]))
    assert len(got) == len(expected)
    for (gk, gp), (ek, ep) in zip(got, expected):
        assert gk == ek
        assert [t for t, _ in gp] == [t for t, _ in ep]
        for (_, gw), (_, ew) in zip(gp, ep):
            assert gw == pytest.approx(ew, rel=1e-6, abs=1e-6)
        text = ", ".join(f"{t}:{w:.6f}" for t, w in gp)
        assert all(re.fullmatch(r"-?\d+\.\d{6}", p.rsplit(":", 1)[1]) for p in text.split(", ") if p)


def _parse_weights(s):
    """Split 'term:weight, term:weight' knowing terms may hold ', ' or ':'."""
    if s == "":
        return []
    out = []
    for m in re.finditer(r"(.*?):(-?\d+\.\d{6})(?:, |$)", s, flags=re.S):
        out.append((m.group(1), float(m.group(2))))
    return out


def test_export_round_trips_through_csv(spark, data_root):
    base = f"{data_root}/sf0.001"
    def key(r):
        return tuple("\0" if x is None else x for x in r)

    direct = sorted((tuple(r) for r in text_plans.tfidf_export(spark, base).collect()), key=key)
    exported = sorted(
        (tuple(r) for r in text_plans.review_tfidf_export(spark, base).collect()), key=key
    )
    assert exported == direct


def test_maps_and_submission_scores(spark, data_root):
    base = f"{data_root}/sf0.001"
    maps = text_plans.tfidf_map_by_review(spark, base)
    assert maps.count() == read_table(spark, base, "reviews").count()
    long_rows = text_plans.review_tfidf(spark, base)
    total_map = maps.select(F.explode("weights")).agg(F.sum("value")).first()[0]
    total_long = long_rows.agg(F.sum("tfidf")).first()[0]
    assert total_map == pytest.approx(total_long)
    scored = text_plans.tfidf_score_submissions(spark, base)
    vocab = {r.term: r.idf for r in text_plans.term_idf(spark, base).collect()}
    subs = read_table(spark, base, "review_submissions").collect()
    expected = {}
    for s in subs:
        for t, c in Counter(_python_tokens(s.reviewText)).items():
            if t in vocab:
                expected[(s.seq, t)] = round(c * vocab[t], 6)
    got = {(r.seq, r.term): round(r.tfidf, 6) for r in scored.collect()}
    assert got == expected


def test_tokens_keep_positions(spark, data_root):
    base = f"{data_root}/odd"
    rows = read_table(spark, base, "reviews").select("idx", "reviewText").collect()
    expected = Counter()
    for r in rows:
        for i, t in enumerate(_python_tokens(r.reviewText)):
            expected[(r.idx, i, t)] += 1
    got = Counter((r.idx, r.pos, r.token) for r in text_plans.review_tokens(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("cap", [1, 500, 3001])
def test_capped_vocabulary_matches_brute_force(spark, data_root, cap):
    base = f"{data_root}/sf0.01"
    total = Counter()
    for r in read_table(spark, base, "reviews").select("reviewText").collect():
        total.update(_python_tokens(r.reviewText))
    order = sorted(total, key=lambda t: (-total[t], t))[:cap]
    expected = [(t, i + 1, total[t]) for i, t in enumerate(order)]
    got = sorted(
        (tuple(r) for r in text_plans.vocabulary(spark, base, vocab_size=cap).collect()),
        key=lambda r: r[1],
    )
    assert got == expected
