"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    get_shuffle_stats,
)
from vialflow.llm import linking, prefix_links
from vialflow.llm.hamming import guaranteed_distance, find_hamming_edges
from vialflow.llm.minhash import shingle_sets, minhash_signatures
from vialflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from vialflow.llm.queries import NEAR_DUPLICATE_CONFIG, near_duplicates, read_table
from vialflow.operators.bloom import MAX_BYTES_SETTING
from vialflow.storage import Scratch


def reference_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def brute_force_duplicate_groups(rows, similarity):
    doc_shingles = [
        set(map(hash, reference_shingles(text, similarity.shingle_words)))
        for _, text in rows
    ]

    def is_near_duplicate(a, b):
        if not a or min(len(a), len(b)) < 0.7 * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return overlap >= similarity.threshold * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(doc_shingles[a], doc_shingles[b])
    ]
    for (doc_id, _), shingles, group in zip(
        rows, doc_shingles, reference_components(len(rows), edges)
    ):
        min_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def collect_hamming_links(spark, signatures, errors, most_distance, block_rows):
    rows = enumerate(np.array(signatures, np.uint8).view(np.int64).tolist())
    df = spark.createDataFrame(list(rows), "node bigint, signature array<bigint>")
    with Scratch(spark, "test") as scratch:
        return collect_rows(
            find_hamming_edges(df, errors, most_distance, block_rows, scratch)
        )


def test_minhash_agreement_approximates_jaccard_similarity():
    rng = random.Random(1)
    text = random_text(rng, 400)
    texts = [
        text,
        *[apply_random_edits(rng, text, num_edits) for num_edits in (3, 20, 80, 400)],
    ]
    signatures = minhash_signatures(*shingle_sets(pa.array(texts), 3), 2048)
    for other_text, signature in zip(texts, signatures):
        a = reference_shingles(text, 3)
        b = reference_shingles(other_text, 3)
        assert (signature == signatures[0]).mean() == pytest.approx(
            len(a & b) / len(a | b), abs=0.035
        )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_finds_pairs_with_worst_case_mismatch_distribution(spark, errors):
    rng, num_chunks = np.random.default_rng(errors), 4
    originals = rng.integers(0, 256, (60, num_chunks, 8))
    copies = originals.copy()
    for i, copy in enumerate(copies):
        # Odd-numbered copies exceed the guaranteed distance by one.
        matching_chunk_index = rng.integers(num_chunks) if i % 2 == 0 else None
        for chunk_index, chunk in enumerate(copy):
            chunk[
                rng.choice(
                    8, errors + (chunk_index != matching_chunk_index), replace=False
                )
            ] ^= 1
    signatures = np.concatenate([originals, copies]).reshape(120, -1)
    edges = collect_hamming_links(
        spark, signatures, errors, guaranteed_distance(num_chunks, errors), 500
    )
    assert set(edges) == {(i, i + 60) for i in range(0, 60, 2)}


def test_skewed_bucket_preserves_connectivity_across_blocks(spark):
    signatures = np.random.default_rng(3).integers(0, 5, (400, 16))
    signatures[:, :8] = 7
    distances = (signatures[:, None] != signatures).sum(axis=2)
    expected = reference_components(400, zip(*np.nonzero(distances <= 2)))
    assert 100 < len(set(map(frozenset, expected))) < 350
    assert (
        reference_components(400, collect_hamming_links(spark, signatures, 0, 2, 30))
        == expected
    )


def test_edge_count_is_linear_for_bucket_of_near_duplicates(spark):
    signatures = np.zeros((3000, 16), int)
    signatures[:, 8], signatures[:, 9] = np.divmod(np.arange(3000), 256)
    edges = collect_hamming_links(spark, signatures, 0, 2, 200)
    assert len(edges) < 1.3 * 3000
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {0}
    while frontier:
        frontier = set().union(*map(neighbours.get, frontier)) - visited
        visited = visited | frontier
    assert len(visited) == 3000


@pytest.mark.parametrize("similarity", [NEAR_DUPLICATE_CONFIG, SimilarityConfig()])
def test_groups_match_brute_force_with_small_blocks(spark, configure, similarity):
    rng = random.Random(2)
    hot_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 100)
    edit_chain = [random_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[hot_text] * 40,
        hot_text.upper().replace(" ", "\n "),
        *[apply_random_edits(rng, hot_text, rng.randint(1, 7)) for _ in range(120)],
        *[f"{shared_prefix} {random_text(rng, rng.randint(4, 40))}" for _ in range(80)],
        *edit_chain,
        *[random_text(rng, rng.randint(1, 60)) for _ in range(60)],
        *["", None, "ONE"],
    ]
    rng.shuffle(texts)
    rows = [
        *with_edge_case_rows(texts),
        (5, "another text under a used id"),
        (None, hot_text),
    ]
    configure(LARGE_SCALE_CONF)
    result = near_duplicate_groups(
        documents(spark, rows), replace(similarity, block_rows=12)
    )
    assert_same_rows(
        collect_rows(result), brute_force_duplicate_groups(rows, similarity)
    )


def make_templated_pages(num_pages):
    """Generate pages that are 85% boilerplate.

    Only the edited copies and some pages with very little unique text are near-duplicates.
    """
    rng = random.Random(6)
    template = random_text(rng, 170)

    def make_page(num_unique_words):
        return " ".join(
            [template, *(f"w{rng.getrandbits(32)}" for _ in range(num_unique_words))]
        )

    pages = [
        make_page(rng.randint(1, 14) if i % 20 == 1 else 45) for i in range(num_pages)
    ]
    return list(
        enumerate([*pages, *[apply_random_edits(rng, text, 1) for text in pages[::25]]])
    )


@pytest.mark.parametrize("similarity", [NEAR_DUPLICATE_CONFIG, SimilarityConfig()])
def test_cost_scales_linearly_for_templated_pages(spark, monkeypatch, similarity):
    sets_processed = defaultdict(int)
    original_connect = linking._connect_blocks
    original_similar = prefix_links._similar

    def with_set_counter(func, sets_per_row):
        def count_and_run(df, *args):
            sets_processed[num_pages] += (
                sets_per_row * df.count() if "signature" not in df.columns else 0
            )
            return func(df, *args)

        return count_and_run

    monkeypatch.setattr(
        linking, "_connect_blocks", with_set_counter(original_connect, 1)
    )
    monkeypatch.setattr(prefix_links, "_similar", with_set_counter(original_similar, 2))
    for num_pages in (250, 1000):
        rows = make_templated_pages(num_pages)
        result = near_duplicate_groups(
            documents(spark, rows), replace(similarity, block_rows=30)
        )
        assert_same_rows(
            collect_rows(result), brute_force_duplicate_groups(rows, similarity)
        )
    assert sets_processed[1000] < 5 * sets_processed[250] < 5 * 3 * 250


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_sequential_text(first, last):
        return " ".join(map(str, range(first, last + 2)))

    rows = enumerate(
        [
            make_sequential_text(0, 100),
            make_sequential_text(0, 85),
            make_sequential_text(500, 600),
            make_sequential_text(500, 584),
        ]
    )
    result = near_duplicate_groups(documents(spark, rows), NEAR_DUPLICATE_CONFIG)
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(collect_rows(result), expected)


def test_sample_groups_match_brute_force(spark, sample):
    rows = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    assert_same_rows(
        collect_rows(near_duplicates(spark, sample)),
        brute_force_duplicate_groups(rows, NEAR_DUPLICATE_CONFIG),
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rng = random.Random(4)
    text = random_text(rng, 200)
    unique_rows = [
        (1, text),
        (3, "other words under a used id"),
        (4, None),
        (5, ""),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [*unique_rows, (1, text), (2, text), (3, apply_random_edits(rng, text, 1))],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(documents(spark, unique_rows))
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("filter_bytes, most_shuffled", [(1 << 20, 101), (1, 500)])
def test_deduplication_shuffles_only_candidates_and_is_exact_with_saturated_bloom_filter(
    spark, configure, filter_bytes, most_shuffled
):
    rng = random.Random(5)
    unique_rows = [(doc_id, random_text(rng, 30)) for doc_id in range(400)]
    duplicate_rows = [(doc_id + 1000, text) for doc_id, text in unique_rows[:99]]
    configure({MAX_BYTES_SETTING: filter_bytes})
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*unique_rows, *duplicate_rows, unique_rows[200]]).coalesce(2)
    )
    configure(LARGE_SCALE_CONF)
    assert (
        0
        < max(num_rows for _, num_rows in get_shuffle_stats(deduplicated_df))
        <= most_shuffled
    )
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(documents(spark, unique_rows))
    )
