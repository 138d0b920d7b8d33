"""Test the corpus pipeline end to end on sample data, with injected cases for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    with_conflicting_columns,
    apply_random_edits,
    reference_token_ids,
    unpack_ids,
)
from tests.support import collect_rows
from vialflow.llm.queries import LANGUAGE_WEIGHTS, read_table
from vialflow.storage import materialize

JUNK, EMPTY, NULL, COPY, NEAR_COPY, LONG = range(10_000, 10_006)


def test_stages_filter_deduplicate_mix_and_pack_in_sequence(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    clean_df = docs.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").orderBy(
        "doc_id"
    )
    original_text = clean_df.filter("n_chars > 3000").first().text
    injected = {
        # Deliberately corrupted text.
        JUNK: original_text.upper().replace(" ", "!! "),
        EMPTY: "",
        NULL: None,
        COPY: original_text,
        NEAR_COPY: apply_random_edits(random.Random(1), original_text, 2),
        LONG: " ".join(row.text for row in clean_df.take(80)),
    }
    injected_df = spark.createDataFrame(
        [*injected.items()] * 2, "doc_id bigint, text string"
    )
    results = [
        with_conflicting_columns(
            docs.unionByName(injected_df, allowMissingColumns=True)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample), name))
    raw_df, *filtered_dfs, pieces_df = results
    assert all(result.dtypes == raw_df.dtypes for result in filtered_dfs)
    selected, deduplicated, mixed = (
        dict(collect_rows(result, "doc_id", "text")) for result in filtered_dfs
    )

    assert selected.keys() & injected.keys() == {COPY, NEAR_COPY, LONG}
    assert selected.keys() >= {doc_id for (doc_id,) in collect_rows(clean_df, "doc_id")}
    assert (
        deduplicated.keys() & injected.keys() == {LONG}
        and deduplicated.keys() < selected.keys()
    )
    assert (
        len(set(deduplicated.values()))
        == filtered_dfs[1].count()
        > 0.85 * len(selected)
    )
    assert mixed.keys() < deduplicated.keys() and len(mixed) == filtered_dfs[2].count()

    tokens_by_doc = {doc_id: [] for doc_id in mixed}
    for doc_id, ids in collect_rows(pieces_df.orderBy("piece"), "doc_id", "ids"):
        tokens_by_doc[doc_id] += unpack_ids(ids)
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in mixed.items()
    }
    token_counts = Counter()
    for doc_id, lang in collect_rows(
        filtered_dfs[2].filter("lang IS NOT NULL"), "doc_id", "lang"
    ):
        token_counts[lang] += len(tokens_by_doc[doc_id])
    language_shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert language_shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.05)


def test_empty_input_produces_empty_output(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).filter("false").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"ids", "sequence_id", "offset"} < set(
        packed_df.columns
    )
