"""Token alignment, personal data and repeated stretches against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from quire.llm import alignment, periodic, private_data, queries
from quire.llm.words import spaced, split_words

TEXTS = [None, "", " \n\t ", "a", "Hello there, world", " two  spaces", "é ß 漢字 🦙", "under▁score", "<|endoftext|></s> is text", "ab" * 3000, "It's 1,234.5 o'clock\r\n"]


def _frame(spark, texts):
    return spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, pairs string, text string")


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _aligned(text, files):
    """Tokens, links and groups of a text by comparing all byte ranges."""
    first, second = tokenizers.Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    sides = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spans = []
    for ids, spelling in zip(sides, (alignment.ByteTokens(files[0]).spelling, alignment.PieceTokens(files[1]).spelling)):
        if not text or b"".join(spelling[i] for i in ids) != b" " + text.encode():
            return [], [], [], ""
        at = 0
        own = []
        for i in ids:
            own.append((i, at, at + len(spelling[i])))
            at += len(spelling[i])
        spans.append(own)
    a, b = spans
    links = [(i, k) for i, low, high in a for k, left, right in b if left < high and low < right]
    groups, since = [], 0
    for end in sorted({s[2] for s in a} & {s[2] for s in b}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if since < e <= end) for side in spans))
        since = end
    return *sides, links, ";".join(groups)


def test_alignment_matches_all_pairs(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "_STRETCH", 7)
    texts = [*TEXTS, TEXTS[4], "Hello world " * 9]
    expected = [_aligned((t or "")[:600], vocabularies) for t in texts]
    docs = _frame(spark, [t and t[:600] for t in texts])
    counts = Counter(link for e in expected for link in e[2])
    most = {}
    for (_, k), n in counts.items():
        most[k] = max(n, most.get(k, 0))
    for row in alignment.link_counts(docs, *vocabularies).collect():
        a, b, links, groups = expected[row.doc_id]
        best = sum(counts[x] == most[x[1]] for x in links)
        assert tuple(row)[1:7] == (len(a), len(b), len(groups.split(";")) if groups else 0, len(links), best, sum(counts[x] for x in links))
    for row in alignment.token_groups(docs, *vocabularies).collect():
        a, b, _, groups = expected[row.doc_id]
        assert (row.a_ids, row.b_ids) == ([*a], [*b])
        starts = zip([0, *row.a_ends], row.a_ends, [0, *row.b_ends], row.b_ends)
        assert ";".join(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}" for i, j, k, m in starts) == groups


def test_alignment_of_no_documents(spark, vocabularies):
    assert alignment.link_counts(_frame(spark, [None]).limit(0), *vocabularies).count() == 0


def _runs(words, shortest):
    """Runs by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_match_every_period(shortest):
    rng = random.Random(shortest)
    texts = []
    for _ in range(300):
        n, kinds = rng.randrange(70), rng.choice([1, 2, 3, 50])
        words = [str(rng.randrange(kinds)) for _ in range(n)]
        if n and rng.random() < 0.5:
            period, start = rng.randrange(1, n + 1), rng.randrange(n)
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        texts.append(words)
    found = [r for w in split_words(pa.array([" ".join(t) for t in texts]), spaced, False) for r in periodic.runs_of(w, shortest)]
    assert found == [_runs(t, shortest) for t in texts]


def test_runs_are_collapsed(spark):
    texts = [None, "", "so " * 13 + "it\ngoes", "one two three " * 5, "no repeats here"]
    rows = {r.doc_id: r for r in periodic.periodic_runs(_frame(spark, texts)).collect()}
    assert [rows[i].collapsed for i in range(5)] == ["", "", "so it goes", "one two three", "no repeats here"]
    assert [tuple(r) for r in rows[3].runs] == [(0, 15, 3)]
    digests = {r.doc_id: r for r in queries.run_digests(_frame(spark, texts)).collect()}
    assert tuple(digests[3])[1:6] == (1, 0, 15, 3, 5000)
    assert tuple(digests[4])[1:6] == (0, None, None, None, None)


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(_digits(v)) <= 19 and _luhn(_digits(v))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(_digits(v)) <= 15),
]


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers are made up.
    rng = random.Random(5)
    parts = ["a.b@c.de", "@", ".", "x@y.z_q@r.st", "+1 (555) 010-9999", "+", "4111 1111-1111 1111", "10.0.0.255", "1.2.3.4.5.6.7.8", "999.1.1.1", "007.000.1.1", " ", "é🦙", "-", "12", "word", "\n"]
    texts = [None, "", "a" * 50_000, "1." * 20_000, "12 " * 20_000, *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300))]
    for row in private_data.private_spans(_frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        expected = sorted((m.start(), kind, m.end()) for kind, (p, valid) in enumerate(PLAIN) for m in re.finditer(p, text) if valid(m[0]))
        assert [(s.start, s["rank"], s.end) for s in row.spans if s.kind != "term"] == expected


def test_revealing_terms_are_generalised_or_removed(spark):
    # An invented person, whose nickname and desk number occur only near the address.
    filler = [" ".join(f"w{(i * 7 + j) % 97}" for j in range(60)) for i in range(60)]
    about = [f"w{i} w{i + 1} Zorro at desk 4711 writes from z@example.org w{i + 2} w{i + 3}" for i in range(5)]
    desks = [f"w1 desk {1000 + i} is free w{i}" for i in range(200)]
    clean = {r.doc_id: r.text for r in private_data.sanitise(_frame(spark, [*about, *filler, *desks, None])).collect()}
    assert "Zorro" not in clean[0] and "4711" not in clean[0] and "z@example.org" not in clean[0]
    assert "[email]" in clean[0] and "0000" in clean[0] and clean[0].startswith("w0 w1 ")
    assert [clean[i + 5] for i in range(60)] == filler
    assert clean[265] is None and clean[65] == desks[0]


def test_copies_of_one_text_reveal_nothing(spark):
    texts = ["Zorro writes from z@example.org today"] * 50 + [f"w{i} today" for i in range(50)]
    found = private_data.private_spans(_frame(spark, texts)).select(F.explode("spans.kind").alias("kind")).distinct().collect()
    assert [r.kind for r in found] == ["email"]


def test_only_texts_with_revealing_words_are_sent_on(spark):
    # An invented person, as above; one text is stored twice, one has no id.
    about = [(i, f"w{i} Zorro writes from z@example.org w{i + 1}") for i in range(5)]
    rows = [*about, about[0], (None, "Zorro was here"), (None, None), *((10 + i, f"w{i % 97} is free") for i in range(200))]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.8)
    plan = found._jdf.queryExecution().executedPlan().toString()
    named = Counter(r.doc_id for r in found.where(F.exists("spans", lambda s: s["kind"] == "term")).collect())
    assert named == {0: 2, 1: 1, 2: 1, 3: 1, 4: 1, None: 1} and found.count() == len(rows)
    assert re.search(r"BroadcastHashJoin \[key#\d+L\], \[key#\d+L\], LeftSemi", plan)
