"""The package's operators over the stored tables, with production parameters.

Each function takes `(spark, base)`, where `base` holds `documents.parquet` and
the other tables, and returns one row for each document, page, conversation or
search hit.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import alignment, decontaminate, language, near_copies, periodic, pieces, private_data, quality, repeats, toxicity, vectors, warc
from quire.llm.tables import small_batches
from quire.sources.tables import read_table, work_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, base, name)


def _share(parts: int):
    """A stable number from 0 to parts - 1 for each document, to hold some out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Training documents that repeat ten words or more of a benchmark item."""
    return decontaminate.benchmark_overlap(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    all_vectors = vectors.whole_weights(_table(spark, base, "embeddings"))
    return vectors.top_k(all_vectors.where(F.col("vec_id") % 50 == 0), all_vectors)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    model = quality.train_quality(docs.where(_share(5) != 0), _table(spark, base, "labels"))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select(
        "doc_id", (_share(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "lang", "text")
    models = language.train_languages(docs.where(_share(4) != 2))
    found = language.identify_language(docs, models)
    return found.select("doc_id", (_share(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs.where(_share(4) != 2), _table(spark, base, "labels"))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", (_share(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every stored page to WARC archives and list what they hold."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, base, "pages"), path)
    found = warc.read_archives(spark, path).where("gap is null")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _vocabulary(name: str) -> bytes:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_model() -> bytes:
    """The public vocabulary of 32,000 pieces."""
    return _vocabulary("piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's three best segmentations into pieces."""
    return pieces.encode_texts(_table(spark, base, "documents").select("doc_id", "text"), piece_model()).drop("text")


def near_copies_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences."""
    return near_copies.similar_documents(_table(spark, base, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur before."""
    return repeats.kept_words(_table(spark, base, "documents"), window=20)


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How every document's byte-level tokens and pieces correspond, against the whole corpus."""
    return alignment.link_counts(_table(spark, base, "documents"), _vocabulary("byte_bpe_50k.json"), piece_model())


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document's addresses, card and phone numbers, and the words that reveal them."""
    spans = F.col("spans")
    listed = F.filter(spans, lambda s: s["kind"] != "term")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, "term")).cast("long") - F.size(F.array_remove(F.array_remove(kinds, "term"), kind)) for kind in private_data.PATTERNS]
    counts = [n.alias(f"n_{kind}") for n, kind in zip(counts, private_data.PATTERNS)]
    digest = F.sha2(private_data.span_list(listed), 256)
    return private_data.private_spans(_table(spark, base, "documents")).select("doc_id", *counts, digest.alias("base_sha256"), private_data.span_list(spans).alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Every text's repeated stretches: their number, the longest one, and digests of all and of the text without them."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
