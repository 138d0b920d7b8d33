"""Greedy allocation of resources that can each be assigned at most once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, get, row_number, size

from vialflow.operators.components import connected_components
from vialflow.operators.skew import salted_lookup_join
from vialflow.storage import materialize
from vialflow.workers import Batches, map_batches


def allocate_resources(
    requests: DataFrame, pool: Sequence[str], request: Sequence[str]
) -> DataFrame:
    """Add `allotted`: up to `wanted` of each request's `choices`, an array of 64-bit resource ids.

    Within a `pool` no resource is allocated twice, and a request gets fewer than `wanted` only if
    all its choices are allocated. Requests with the fewest choices are processed first; the
    `request` columns break ties, so the result is deterministic.

    Requests compete only if shared choices connect them, so each pool is partitioned across tasks
    by connected component. A task's only state is the resources allocated in its current component.
    """
    requests = materialize(requests, "requests")
    first_choice = get("choices", 0)
    edges = requests.select(first_choice.alias("a"), explode("choices").alias("b"))
    components = connected_components(edges)
    lookup_cols = {"_region": "component"}
    request_key = [*pool, *request]
    joined = salted_lookup_join(
        requests, first_choice, components, lookup_cols, "node", spread_by=request_key
    )
    priority_window = Window.partitionBy(*pool, "_region").orderBy(
        size("choices"), *request
    )
    ordered = joined.withColumn("_opens", row_number().over(priority_window) == 1).drop(
        "_region"
    )
    return map_batches(
        ordered,
        _allocate_batches,
        requests.withColumn("allotted", col("choices")).schema,
    )


def _allocate_batches(batches: Batches) -> Batches:
    allocated_ids = np.empty(0, np.int64)
    for batch in batches:
        choices = batch["choices"].flatten().to_numpy()
        end_offsets = np.cumsum(batch["choices"].value_lengths().to_numpy())
        resources, indices = np.unique(
            np.concatenate([choices, allocated_ids]), return_inverse=True
        )
        is_allocated = np.isin(resources, allocated_ids)
        start_flags, limits = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("_opens", "wanted")
        )
        allocations = []
        for starts_component, limit, candidates in zip(
            start_flags, limits, np.split(indices, end_offsets)
        ):
            if starts_component:
                is_allocated[:] = False
            allocations.append(candidates[~is_allocated[candidates]][:limit])
            is_allocated[allocations[-1]] = True
        allocated_ids = resources[is_allocated]
        offsets = np.cumsum([0, *map(len, allocations)], dtype=np.int32)
        allotted = pa.ListArray.from_arrays(
            offsets, resources[np.concatenate(allocations)]
        )
        yield batch.drop_columns("_opens").append_column("allotted", allotted)
