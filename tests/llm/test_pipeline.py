"""The corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark):
    def text(seed: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(90))

    folder = tempfile.mkdtemp(prefix="tallyhouse-corpus-")
    rows = [(i, text(i), "aa", f"s{i % 2}") for i in range(8)] + [(10, text(1), "aa", "s1"), (11, "short", None, None), (12, None, None, "s0"), (13, text(20) + " " + text(99), "aa", "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, text(99))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source"]
    ids = {r.doc_id for r in mix.collect()}
    assert ids and ids <= set(range(8)) and len(ids) >= 6
