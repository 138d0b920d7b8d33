import zlib
from collections import Counter
from itertools import cycle
from pathlib import Path

import pytest
import xxhash

from tests.llm.corpora import documents, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, collect_rows
from vialflow.llm.queries import SHARDS, document_shards, read_table
from vialflow.llm.sharding import build_lookup_table, with_shard, write_shards


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(SHARDS)
    assert set(Counter(table).values()) == {1024, 1025}
    assert build_lookup_table(SHARDS[::-1]) == table


def test_lookup_table_matches_round_robin_over_preference_lists():
    def build_preference_list(name):
        offset, stride = divmod(xxhash.xxh3_128_intdigest(name.encode()), 2**64)
        return [(offset + step * (stride % 1008 + 1)) % 1009 for step in range(1009)]

    shard_by_slot = {}
    preferences = {name: build_preference_list(name) for name in SHARDS}
    assert all(sorted(order) == list(range(1009)) for order in preferences.values())
    for _, name in zip(range(1009), cycle(SHARDS)):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    assert build_lookup_table(SHARDS, 1009) == [
        shard_by_slot[slot] for slot in range(1009)
    ]


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(
        build_lookup_table({"small": 1, "medium": 2, "large": 7}, 1009)
    )
    assert slot_counts == pytest.approx(
        {"small": 101, "medium": 202, "large": 706}, abs=1
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table(SHARDS[1:])
    n_reassigned = sum(old not in (new, SHARDS[0]) for old, new in zip(before, after))
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (["a"], 9), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_by_slot_without_shuffle(spark):
    rows = with_edge_case_rows(["text"] * 40)
    sharded_df = with_shard(documents(spark, rows), ["a", "b", "c"], slots=31)
    table = build_lookup_table(["a", "b", "c"], 31)
    assignments = collect_rows(sharded_df, "doc_id", "slot", "shard")
    assert all(shard == table[slot] for _, slot, shard in assignments)
    assert len(set(assignments)) == len({doc_id for doc_id, _ in rows})
    assert_same_rows(collect_rows(sharded_df, "doc_id", "text"), rows)
    assert "hashpartitioning" not in get_final_plan(sharded_df)
    assert with_shard(documents(spark, []), ["a"], slots=31).isEmpty()


def test_written_shards_contain_all_rows(spark, target):
    docs_df = documents(spark, with_edge_case_rows(["text"] * 40))
    write_shards(docs_df, target, ["a", "b"], slots=31)
    assert {path.name for path in Path(target).glob("shard=*")} == {
        "shard=a",
        "shard=b",
    }
    expected = collect_rows(
        with_shard(docs_df, ["a", "b"], slots=31), "doc_id", "text", "shard"
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(target), "doc_id", "text", "shard"), expected
    )
    assert write_shards(
        documents(spark, []), f"{target}-none", ["a"], slots=31
    ).isEmpty()


def test_sample_data_is_sharded_evenly(spark, large_sample):
    stored_df = document_shards(spark, large_sample)
    rows = collect_rows(read_table(spark, large_sample, "documents"), "doc_id", "text")
    expected = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in rows]
    assert_same_rows(collect_rows(stored_df, "doc_id", "text_crc32"), expected)
    sizes = Counter(collect_rows(stored_df, "shard")).values()
    assert len(sizes) == len(SHARDS) and max(sizes) < 1.4 * sum(sizes) / len(SHARDS)
