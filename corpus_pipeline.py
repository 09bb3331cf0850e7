"""From stored documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before kept and returns what it
keeps, in the same columns; the last returns each document's segmentations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontaminate, near_copies, pieces, quality, repeats
from quire.llm.queries import piece_model
from quire.llm.tables import small_batches, stored, with_row_key
from quire.sources.tables import read_table


def _named(docs: DataFrame) -> DataFrame:
    """`(doc_id, text, whole)`: stages then add columns of their own without touching the table's."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole"))


def _unpacked(kept: DataFrame) -> DataFrame:
    """The table's own columns, with the texts that a stage left."""
    return kept.select(F.col("whole").withField("text", F.col("text")).alias("whole")).select("whole.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on their labels, rejects."""
    small_batches(spark)
    model = quality.train_quality(docs, read_table(spark, base, "labels"))
    return _unpacked(quality.score_quality(_named(docs), model, "quality").where("quality >= 0.3"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of several equal rows."""
    small_batches(spark)
    keyed = with_row_key(_named(docs))
    found = near_copies.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"), count_links=False)
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    kept = keyed.join(stored(copies, "dropped-documents"), "_row", "left_anti")
    equal = F.col("_unsure") & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return _unpacked(kept.where(~equal).unionByName(kept.where(equal).dropDuplicates(["_row"])))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 20 words that occur before, and documents that hold nothing else."""
    small_batches(spark)
    cut = _unpacked(repeats.without_copies(_named(docs)))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item; shorter items prove nothing."""
    small_batches(spark)
    items = read_table(spark, base, "benchmark").where(F.regexp_count(F.lower("text"), F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+")) >= 10)
    # By text, since ids can be null or name several texts.
    keyed = _named(docs).withColumn("key", F.xxhash64("text"))
    found = decontaminate.benchmark_overlap(keyed, items, doc_id="key")
    dropped = stored(found.where("contaminated").select(F.col("doc_id").alias("key")), "dropped-documents")
    return _unpacked(keyed.join(dropped, "key", "left_anti"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace each text by its best segmentations into pieces."""
    small_batches(spark)
    return pieces.encode_texts(docs, piece_model()).drop("text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate join", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents, each written before the next begins."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
