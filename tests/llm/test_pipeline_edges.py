"""The corpus pipeline's stages on tables with short benchmark items and clashing column names."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [f"the answer is yes {passage}", "the answer is yes and nothing else is said here", f"other words {passage} follow", " ".join(f"b{i}" for i in range(12)), None, ""]
    names = ["_row", "_key", "_quality", "_first", "_unsure", "_cut", "key", "quality", "whole", "n"]
    rows = [(i, t, *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    items = [("short", "yes"), ("long", " ".join(f"b{i}" for i in range(12))), ("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = [range(6), range(6), range(6), [0, 1, 2, 4, 5]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = {r.doc_id: r for r in kept.collect()}
        if stage is not corpus_pipeline.keep_good_text:
            assert sorted(found) == [*ids]
        assert all(tuple(r)[2:] == rows[i][2:] for i, r in found.items())
        if stage is corpus_pipeline.cut_repeated_passages:
            assert found[2].text == "other words follow" and found[0].text == texts[0]
