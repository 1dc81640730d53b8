"""The whole pipeline on the smallest tables, and its stages on rows with missing and repeated ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from kindred.llm.text import table
from kindred.session import cut_lineage, local_path


def test_stages_only_take_away(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf0001))
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == left


def test_stages_decide_by_row(spark, tmp_path):
    # Texts made up for the test.
    one, two, three = (" ".join(f"{name}{k * k % 97}" for k in range(120)) for name in ("red", "blue", "green"))
    frame = lambda rows: spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = lambda docs: sorted((tuple(r)[:2] for r in docs.collect()), key=str)
    root = str(tmp_path)
    spark.createDataFrame([(1, " ".join(one.split()[20:60]))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    clean = corpus_pipeline.drop_contaminated(spark, frame([(None, one), (None, two), (5, three)]), root)
    assert left(clean) == sorted([(None, two), (5, three)], key=str)
    copies = frame([(None, one), (None, one), (7, two), (7, two), (None, three), (3, three), (4, three)])
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        assert left(stage(spark, copies, root)) == sorted([(None, one), (7, two), (3, three)], key=str)


def test_a_repeated_passage_of_fifty_short_words_is_cut(spark, tmp_path):
    # Texts made up for the test: 60 words of 299 bytes, and 25 long words of as many.
    passage, few = " ".join(f"w{k * k % 997:03d}" for k in range(60)), " ".join(f"longword{k * k % 997:03d}" for k in range(25))
    own = lambda i: " ".join(f"{i}own{k}of{i}" for k in range(30))
    rows = [(i, f"{own(i)} {shared} {own(i + 4)}") for i, shared in enumerate([passage, passage, few, few])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert [left[i]["text"] for i in (0, 2, 3)] == [rows[i][1] for i in (0, 2, 3)]
    assert left[1]["text"].replace(" ", "") == (own(1) + own(5)).replace(" ", "") and left[1]["n_chars"] == len(left[1]["text"])


def test_extra_columns_stay_and_empty_tables_pass(spark, sf0001, tmp_path):
    names = ("score", "kept", "n_removed", "predicted")
    docs = table(spark, sf0001, "documents").withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = cut_lineage(stage(spark, rows, sf0001))
            assert rows.columns == docs.columns and all(r[c] == f"{c}{r['doc_id']}" for r in rows.collect() for c in names)
        assert (corpus_pipeline.STAGES[-1][1](spark, rows, sf0001).count() > 0) == (rows.count() > 0)


def test_stages_remove_the_tables_of_the_one_before(spark, sf0001):
    docs, seen = table(spark, sf0001, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = cut_lineage(stage(spark, docs, sf0001))
        assert not any(os.path.exists(local_path(p)) for p in seen) and docs.count() > 0
        seen += corpus_pipeline._left_over
    assert seen
