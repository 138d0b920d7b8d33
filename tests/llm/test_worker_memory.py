"""Python worker memory stays low relative to the executor JVM. All text is synthetic."""

import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, tokenizer_path
from tests.llm.test_tokens import encode
from tests.support import get_final_plan
from vialflow.llm import tokens
from vialflow.llm.arrays import make_text_udf
from vialflow.llm.packing import pack_pieces
from vialflow.workers import map_batches


@pytest.fixture
def encoder():
    return tokens.FragmentEncoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


@pytest.mark.parametrize("as_column", [False, True])
def test_idle_worker_releases_freed_memory(spark, as_column):
    def get_rss_mb(pid: int) -> int:
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10

    def allocate_and_measure(texts: pa.Array) -> pa.Array:
        blocks = [np.ones(8000) for _ in range(3000)]
        # Retain some blocks after the task, like a cache, so the heap cannot shrink on its own.
        tokens.kept_by_test = blocks[99::100]
        return pa.array([[os.getpid(), get_rss_mb(os.getpid())]] * len(texts))

    def process_batches(batches):
        return (
            pa.record_batch({"worker": allocate_and_measure(batch["text"])})
            for batch in batches
        )

    input_df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    if as_column:
        worker_stats_df = input_df.select(
            make_text_udf(spark, allocate_and_measure, "array<bigint>")("text")
        )
    else:
        worker_stats_df = map_batches(input_df, process_batches, "worker array<bigint>")
    [[[pid, busy_rss_mb]]] = worker_stats_df.collect()
    assert get_rss_mb(pid) < busy_rss_mb - 150


def test_word_cache_is_compact_and_avoids_reencoding(encoder, monkeypatch):
    word_count = 50_000
    texts = [" ".join(f"w{i}" for i in range(word_count))]
    expected = [reference_token_ids(texts[0])]
    encode(encoder, ["a start"])
    tracemalloc.start()
    try:
        arrow_bytes_before = pa.total_allocated_bytes()
        encoder.encode(pa.array(texts))
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 60 * word_count

    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encode(encoder, texts) == expected


def test_hash_collisions_do_not_change_token_ids(encoder, monkeypatch):
    original_hash = tokens.hash_strings
    monkeypatch.setattr(
        tokens, "hash_strings", lambda strings: original_hash(strings) % 3
    )
    texts = [*EDGE_CASE_TEXTS, " ".join(f"w{i}" for i in range(200)), "long" * 20]
    expected = [reference_token_ids(text) for text in texts]
    assert encode(encoder, texts) == encode(encoder, texts) == expected


def test_pack_pieces_starts_no_python_workers(spark):
    packed_df = pack_pieces(
        spark.range(100).selectExpr("id % 7 + 1 AS length"), capacity=8
    )
    assert len(packed_df.collect()) == 100
    assert not re.search("ExistingRDD|Python|InArrow", get_final_plan(packed_df))
