"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A corpus is a directory with `manifest.json` and three little-endian files per part:

- `<name>.tokens`: the concatenated token ids of the part's documents, in the smallest unsigned
  integer type that fits them.
- `<name>.offsets`: unsigned 64-bit offsets into that file: each document's start, then the end.
- `<name>.doc_ids`: signed 64-bit document ids. Documents with null ids come first and are unlisted.

The manifest lists the parts in order, each with its `base`: the token count of all earlier parts.
A document's global offset is its part's base plus its offset within the part.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from vialflow.filesystems import arrow_location
from vialflow.llm.arrays import slice_text_batches, to_binary
from vialflow.llm.tokens import TOKEN_ID_DTYPE, EncodeFn, TokenizerFile
from vialflow.storage import Folder
from vialflow.workers import Batches, map_batches

MANIFEST = "manifest.json"
OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")

_FILE_EXTENSIONS = ("tokens", "offsets", "doc_ids")
_TOKENS_PER_BATCH = 1 << 20

# Called in a task to resolve the corpus's filesystem and its path on that filesystem.
_PathResolver = Callable[[], tuple[fs.FileSystem, str]]


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    files: fs.FileSystem | None = None,
) -> dict:
    """Write each text's tokens, untruncated and followed by `end_id`, and return the manifest.

    `folder` must be accessible to all executors and must not already contain a corpus. Documents
    are sorted by `doc_id`, and each task writes one id range under a unique name, so leftovers from
    failed or duplicate attempts are never listed. The manifest is written last, as the commit.

    Tasks write through PyArrow. Hadoop URI schemes such as `s3a` are translated; for any other
    store, pass its filesystem as `files`, or the path is rejected before any text is read.

    A null or empty text is encoded as just the end id. Null ids sort first, and rows with duplicate
    ids are all kept, ordered by text hash. Other columns are ignored. Empty input writes no parts.
    """
    spark = documents.sparkSession
    corpus = Folder(spark, folder)
    resolve_path = partial(arrow_location, corpus.qualified, files)
    resolve_path()
    if corpus.exists(MANIFEST):
        raise FileExistsError(corpus / MANIFEST)
    tokenizer = TokenizerFile(spark, tokenizer_path)
    token_dtype = np.min_scalar_type(max(tokenizer.largest_id(), end_id)).newbyteorder(
        "<"
    )
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    encode = tokenizer.encoder(end_id)
    part_metadata = map_batches(
        texts.orderBy("doc_id", xxhash64("text")),
        partial(_write_part, locate=resolve_path, encode=encode, token=token_dtype),
        "partition int, name string, documents bigint, tokens bigint",
    )
    parts = sorted(part_metadata.collect())
    base_offsets = accumulate((part.tokens for part in parts), initial=0)
    manifest = {
        "token_type": token_dtype.str,
        "end_id": end_id,
        "parts": [
            {
                "name": part.name,
                "documents": part.documents,
                "tokens": part.tokens,
                "base": base,
            }
            for part, base in zip(parts, base_offsets)
        ],
    }
    corpus.create_text(MANIFEST, json.dumps(manifest, indent=1))
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, files: fs.FileSystem | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`, one task per part.

    `ids` are little-endian unsigned 32-bit integers, regardless of their width on disk. Files on a
    mounted filesystem are memory-mapped; others are fetched with range reads.
    """
    corpus = Folder(spark, folder)
    manifest = json.loads(corpus.read_text(MANIFEST))
    num_parts = len(manifest["parts"])
    resolve_path = partial(arrow_location, corpus.qualified, files)
    return map_batches(
        spark.range(num_parts, numPartitions=max(num_parts, 1)),
        partial(_read_parts, locate=resolve_path, manifest=manifest),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_part(
    batches: Batches, locate: _PathResolver, encode: EncodeFn, token: np.dtype
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    num_docs = num_tokens = 0
    with _open_part_files(locate, name, writing=True) as (
        token_file,
        offset_file,
        id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET))
        for batch in slice_text_batches(chain([first_batch], batches)):
            ids, offsets = encode(batch["text"])
            token_file.write(ids.astype(token))
            offset_file.write((num_tokens + offsets[1:]).astype(OFFSET))
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype(DOC_ID))
            num_docs, num_tokens = num_docs + len(batch), num_tokens + len(ids)
    yield pa.record_batch(
        {
            "partition": pa.array([partition_id], pa.int32()),
            "name": [name],
            "documents": [num_docs],
            "tokens": [num_tokens],
        }
    )


def _read_parts(batches: Batches, locate: _PathResolver, manifest: dict) -> Batches:
    token_dtype = np.dtype(manifest["token_type"])
    for batch in batches:
        for part_index in batch["id"].to_pylist():
            yield from _read_part(locate, manifest["parts"][part_index], token_dtype)


def _read_part(locate: _PathResolver, part: dict, token: np.dtype) -> Batches:
    with _open_part_files(locate, part["name"], writing=False) as (
        token_file,
        offset_file,
        id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET).astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(id_file.read_buffer(), DOC_ID))
        doc_ids = pa.concat_arrays(
            [pa.nulls(part["documents"] - len(non_null_ids), pa.int64()), non_null_ids]
        )
        start = 0
        while start < part["documents"]:
            end = np.searchsorted(offsets, offsets[start] + _TOKENS_PER_BATCH)
            batch_offsets = offsets[start : end + 1]
            buffer = token_file.read_buffer(
                (batch_offsets[-1] - batch_offsets[0]) * token.itemsize
            )
            ids = np.frombuffer(
                buffer, token, count=batch_offsets[-1] - batch_offsets[0]
            ).astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": part["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary(ids, batch_offsets - batch_offsets[0]),
                }
            )
            start = end


@contextmanager
def _open_part_files(
    locate: _PathResolver, name: str, writing: bool
) -> Iterator[list[pa.NativeFile]]:
    filesystem, path = locate()
    if writing:
        filesystem.create_dir(path)
        open_file = filesystem.open_output_stream
    elif isinstance(filesystem, fs.LocalFileSystem):
        open_file = pa.memory_map
    else:
        open_file = filesystem.open_input_file
    with ExitStack() as stack:
        yield [
            stack.enter_context(open_file(f"{path}/{name}.{ext}"))
            for ext in _FILE_EXTENSIONS
        ]
