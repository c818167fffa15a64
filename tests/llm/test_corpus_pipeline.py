"""The whole chain from documents to shards on made-up texts: what has to go goes, everything else stays."""

from __future__ import annotations

import random

import corpus_pipeline
from anemo.operators.lineage import stored_copies

WORDS = [*["the", "of", "and", "to"] * 30, *("".join(random.Random(k).choices("aeiounrstlm", k=6)) for k in range(600))]


def prose(seed: int, n: int = 90) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_clean_documents_reach_a_shard(spark, scratch_dir):
    question = prose(500, 25)
    texts = {k: prose(k) for k in range(60)}
    texts |= {100: texts[3], 101: "junk ### " * 40, 102: f"{prose(501)} {question}", 103: None, 104: ""}
    rows = [(doc_id, text, "en", "web", 0, "own") for doc_id, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question), (2, "the")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    before = stored_copies()
    shards = corpus_pipeline.run(spark, scratch_dir).collect()
    assert stored_copies() == before + 1
    assert {row.doc_id for row in shards} == set(range(60))
    assert all(row.text == texts[row.doc_id] and row.kept == "own" and 0 <= row.shard < 40 for row in shards)
    assert len({(row.shard, row.slot) for row in shards}) == len(shards)
