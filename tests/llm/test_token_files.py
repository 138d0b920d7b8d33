import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs

from tests.llm.corpora import (
    documents,
    reference_token_ids,
    random_text,
    unpack_ids,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, started_jobs
from vialflow.filesystems import UnsupportedFilesystemError
from vialflow.llm.queries import read_table, token_file_digests
from vialflow.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("end_id, token_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(
    spark, configure, tmp_path, end_id, token_type
):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [random_text(rng, rng.randint(0, 50)) for _ in range(100)]
    )
    rng.shuffle(rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    output_dir = tmp_path / "a corpus"
    write_token_files(documents(spark, rows), str(output_dir), end_id)

    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    ids = [[*reference_token_ids(text), end_id] for _, text in sorted_rows]
    starts = list(accumulate(map(len, ids), initial=0))
    actual = read_token_files(spark, str(output_dir)).collect()
    assert [(r.doc_id, r.start, r.n_tokens, unpack_ids(r.ids)) for r in actual] == [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, ids)
    ]

    # A training job must be able to read the files with NumPy alone.
    manifest = json.loads((output_dir / "manifest.json").read_text())
    assert manifest["token_type"] == token_type and len(manifest["parts"]) > 4
    tokens, offsets = [], []
    for part in manifest["parts"]:
        tokens += np.memmap(
            output_dir / f"{part['name']}.tokens", token_type, "r"
        ).tolist()
        part_offsets = np.memmap(output_dir / f"{part['name']}.offsets", "<u8", "r")
        offsets += (part_offsets[:-1] + part["base"]).tolist()
    assert tokens == sum(ids, []) and offsets == starts[:-1]


def test_reads_part_file_in_multiple_batches(spark, target):
    write_token_files(
        documents(spark, [(n, " a" * 600_000) for n in range(5)]), target, 2
    )
    result_df = read_token_files(spark, target).selectExpr(
        "doc_id", "start", "crc32(ids)"
    )
    crc = zlib.crc32(np.array(reference_token_ids(" a") * 600_000 + [2], "<u4"))
    assert collect_rows(result_df) == [(n, n * 600_001, crc) for n in range(5)]


def test_ignores_files_from_failed_attempts_and_never_overwrites_corpus(spark, target):
    Path(target).mkdir()
    (Path(target) / "part-000000-lost.tokens").write_bytes(b"half")
    write_token_files(documents(spark, [(1, None)]), target, 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(2, "other")]), target, 2)
    assert collect_rows(read_token_files(spark, target)) == [
        (1, 0, 1, b"\x02\x00\x00\x00")
    ]


def test_unsupported_filesystem_fails_fast_unless_provided_by_caller(
    spark, tmp_path, mounted
):
    docs_df = documents(spark, [(1, None)])
    corpus_path = f"{mounted}/corpus"
    with started_jobs(spark) as jobs, pytest.raises(UnsupportedFilesystemError):
        write_token_files(docs_df, corpus_path, 2)
    assert not jobs
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    write_token_files(docs_df, corpus_path, 2, files=filesystem)
    assert collect_rows(read_token_files(spark, corpus_path, filesystem)) == [
        (1, 0, 1, b"\x02\x00\x00\x00")
    ]


def test_empty_input_writes_empty_corpus(spark, target):
    assert write_token_files(documents(spark, []), target, 2)["parts"] == []
    assert read_token_files(spark, target).isEmpty()


def test_round_trip_matches_reference_tokenizer_on_sample_data(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    ):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(collect_rows(token_file_digests(spark, sample)), expected)
