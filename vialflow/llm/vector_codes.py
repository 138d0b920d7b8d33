"""Product quantization (one byte per subvector), with codebooks trained by Lloyd's k-means.

Each subvector has a cluster key: its position in the vector, its nearest centroid, and a salt that
splits skewed clusters evenly. Subvectors are persisted to shared storage in a table bucketed by
that key, so they survive executor loss. Each iteration computes the sums per key without a
shuffle, then shuffles only the subvectors whose nearest centroid has changed. Their number
decreases as training converges.

All arithmetic is on integers, so the codebooks do not depend on how the data is partitioned.
"""

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from vialflow.llm.arrays import flatten, to_binary, to_lists, to_matrix
from vialflow.llm.vectors import (
    compute_vector_stats,
    is_finite,
    to_padded_matrix,
    quantize,
)
from vialflow.sinks.dataset import Dataset
from vialflow.storage import Scratch
from vialflow.workers import ship_package

CLUSTER_KEY = ["position", "entry", "salt"]

_VALUES_PER_BUCKET = 1 << 23
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class Codebooks:
    """Centroids (`entries`) per position, in units of 1 / `scale`. Built by `train_codebooks`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a fingerprint that stored codes can use to identify their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace `code` (one centroid index byte per subvector) and the squared `error`.

        Ties go to the lower index. Rows whose `embedding` is null or has a null or non-finite
        component are dropped; all others are kept regardless of id. Requires no shuffle.
        """
        ship_package(embeddings.sparkSession)
        encoded = arrow_udf(self._encode, "code binary, error bigint")(
            quantize(self.scale)
        )
        new_columns = {name: encoded[name] for name in ("code", "error")}
        return embeddings.filter(is_finite()).withColumns(new_columns)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add or replace `embedding`, reconstructed from `code`. Null codes decode to null.

        The job fails if a code's length differs from the codebooks' number of subvectors.
        """
        ship_package(codes.sparkSession)
        return codes.withColumn(
            "embedding", arrow_udf(self._decode, "array<double>")("code")
        )

    def nearest(
        self, position: int, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and the squared distance to it."""
        centroids = self.entries[position]
        distances = np.square(centroids).sum(axis=1) - 2 * parts @ centroids.T
        return distances.argmin(axis=1), distances.min(axis=1) + np.square(parts).sum(
            axis=1
        )

    def _assign(self, positions: pa.Array, parts: pa.Array) -> pa.Array:
        position_ids = positions.to_numpy()
        subvectors = to_matrix(parts)
        labels = np.empty(len(position_ids), np.int32)
        for pos in np.unique(position_ids):
            labels[position_ids == pos], _ = self.nearest(
                pos, subvectors[position_ids == pos]
            )
        return pa.array(labels)

    def _encode(self, vectors: pa.Array) -> pa.Array:
        parts, _, width = self.entries.shape
        matrix = to_padded_matrix(vectors, parts * width, np.int64).reshape(
            -1, parts, width
        )
        codes, errors = zip(
            *(self.nearest(pos, matrix[:, pos]) for pos in range(parts))
        )
        flat_codes = np.stack(codes, axis=1).astype(np.uint8).ravel()
        columns = [
            to_binary(flat_codes, np.arange(len(matrix) + 1) * parts),
            pa.array(sum(errors)),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def _decode(self, codes: pa.Array) -> pa.Array:
        parts, _, width = self.entries.shape
        centroid_ids, offsets = flatten(codes.drop_null())
        if (np.diff(offsets) != parts).any():
            raise ValueError(f"these codebooks are for codes of {parts} bytes")
        vectors = (
            self.entries[np.arange(parts), centroid_ids.reshape(-1, parts)] / self.scale
        )
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return to_lists(vectors.reshape(-1, parts * width)).take(indices)


def write_codes(embeddings: DataFrame, books: Codebooks, target: str) -> int:
    """Publish the encoded rows without their `embedding` column, and return the row count.

    Codes and codebooks are replaced in one atomic commit, so readers never see a mismatched pair.
    """
    with Dataset(embeddings.sparkSession, target).publish() as draft:
        row_count = draft.write("codes", books.encode(embeddings).drop("embedding"))
        entries = books.entries
        draft.facts.update(
            shape=entries.shape, entries=entries.ravel().tolist(), scale=books.scale
        )
    return row_count


def read_codes(spark: SparkSession, target: str) -> tuple[DataFrame, Codebooks]:
    """Read the latest codes and codebooks that `write_codes` published to `target`."""
    version = Dataset(spark, target).current()
    codes = version.read("codes")
    metadata = version.facts
    entries = np.array(metadata["entries"], np.int64).reshape(metadata["shape"])
    return codes, Codebooks(entries, metadata["scale"])


def train_codebooks(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit `entries` centroids (at most 256) for each of the `parts` subvectors of `embedding`.

    Components are multiplied by `scale` and floored. Centroids are initialised from the rows with
    the smallest `vec_id`s (nulls last, ties broken by vector). With fewer rows than `entries`
    there are fewer centroids, and with an empty table none. Each iteration moves a centroid to the
    floored mean of its assigned subvectors; centroids of empty clusters are left unchanged.

    Rows are filtered as in `Codebooks.encode` and are not deduplicated. Vectors are zero-padded to
    a common length divisible by `parts`, and other columns are ignored. Raises `ValueError` if the
    vectors are so large that a distance could overflow 64 bits.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("a code has at least one part, and a part 1 to 256 entries")
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = embeddings.filter(is_finite()).select(
        "vec_id", quantize(scale).alias("vector")
    )
    with Scratch(spark, "codebooks") as scratch, ExitStack() as table_stack:
        vectors = scratch.materialize(
            vectors.withColumn("row", monotonically_increasing_id())
        )
        count, max_length, max_abs = compute_vector_stats(vectors)
        width = max(1, ceil(max_length / parts))
        if parts * width * (2 * max_abs) ** 2 >= 2**63:
            raise ValueError(
                f"the vectors are too large to be compared at scale {scale}"
            )
        seeds = (
            vectors.orderBy(asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
        )
        seed_matrix = to_padded_matrix(
            seeds["vector"].combine_chunks(), parts * width, np.int64
        )
        books = Codebooks(seed_matrix.reshape(-1, parts, width).swapaxes(0, 1), scale)

        min_buckets = ceil(count * parts * width / _VALUES_PER_BUCKET)
        buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
        buckets = min(buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
        members = _split_into_subvectors(vectors, parts, width, salts=buckets)
        for _ in range(rounds if count else 0):
            reassigned = _migrate(members, books, buckets)
            # Drop the previous iteration's table as soon as the new one is written.
            with table_stack.pop_all():
                members = table_stack.enter_context(
                    _bucketed_members(reassigned, buckets)
                )
            books, previous_books = _update_centroids(books, members), books
            if np.array_equal(books.entries, previous_books.entries):
                break
    return books


def _split_into_subvectors(
    vectors: DataFrame, parts: int, width: int, salts: int
) -> DataFrame:
    padding = array_repeat(lit(0), parts * width - size("vector"))
    subvectors = array(
        *[F.slice("vector", pos * width + 1, width) for pos in range(parts)]
    )
    return vectors.withColumn("vector", concat("vector", padding)).select(
        posexplode(subvectors).alias("position", "part"),
        lit(None).cast("int").alias("entry"),
        pmod(xxhash64("row"), lit(salts)).cast("int").alias("salt"),
    )


def _migrate(members: DataFrame, books: Codebooks, buckets: int) -> DataFrame:
    """Assign each subvector to its nearest centroid, shuffling only the reassigned ones."""
    # Mark the UDF nondeterministic so Spark does not evaluate it for both filter and projection.
    nearest = arrow_udf(books._assign, "int").asNondeterministic()("position", "part")
    assigned = members.withColumn("nearest", nearest)
    is_same = col("entry").isNotNull() & (col("entry") == col("nearest"))
    changed = (
        assigned.filter(~is_same).withColumn("entry", col("nearest")).drop("nearest")
    )
    return (
        assigned.filter(is_same)
        .drop("nearest")
        .union(changed.repartition(buckets, *CLUSTER_KEY))
    )


@contextmanager
def _bucketed_members(members: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """Yield `members` as a temporary table bucketed by `CLUSTER_KEY`, so one task reads a key."""
    spark = members.sparkSession
    with Scratch(spark, "members") as scratch:
        table_name = scratch.name.replace("-", "_")
        try:
            writer = members.write.bucketBy(buckets, *CLUSTER_KEY)
            writer.saveAsTable(table_name, format="parquet", path=scratch.qualified)
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _owner_totals(members: DataFrame, width: int) -> DataFrame:
    sums = [F.sum(col("part")[dim]).alias(f"sum_{dim}") for dim in range(width)]
    return members.groupBy(CLUSTER_KEY).agg(F.count("*").alias("members"), *sums)


def _update_centroids(books: Codebooks, members: DataFrame) -> Codebooks:
    """Move each centroid to its cluster mean. Collects one row per centroid to the driver."""
    partials = _owner_totals(members, width=books.entries.shape[2])
    totals = partials.groupBy("position", "entry").sum(
        *partials.columns[len(CLUSTER_KEY) :]
    )
    centroids = books.entries.copy()
    for position, centroid_id, count, *sums in totals.collect():
        centroids[position, centroid_id] = [total // count for total in sums]
    return replace(books, entries=centroids)
