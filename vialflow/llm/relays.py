"""Multi-hop shuffle routing that bounds each task's fan-in and fan-out.

In an all-to-all shuffle, payloads shrink to single records as the corpus grows, and a record present
in every task reaches its bucket once per task. Here each node sends to `fan_out` nodes and receives
from as many. Each hop drops the leading digit of the sender's id and appends one derived from the
record's hash, as in a de Bruijn graph, so equal records are co-located after the last hop regardless
of where they started. Relay nodes deduplicate records before forwarding them.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa

from vialflow.llm.arrays import splitmix64
from vialflow.llm.parcels import HashPartitioner

# At this fan-out, 500,000 records still yield about 30 per payload, and two hops connect 268M nodes.
MAX_FAN_OUT = 1 << 14


@dataclass(frozen=True)
class RelayNetwork:
    """A network whose node ids have `hops` digits in base `fan_out`. One hop is a direct shuffle."""

    fan_out: int
    hops: int

    @classmethod
    def joining(cls, min_nodes: int, max_fan_out: int = MAX_FAN_OUT) -> Self:
        """Build a network with at least `min_nodes` nodes, minimizing hops and then node count."""
        if max_fan_out < 2:
            raise ValueError("a station must be able to send to at least two others")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_nodes)
        bases = count(int(min_nodes ** (1 / hops)))
        return cls(next(base for base in bases if base**hops >= min_nodes), hops)

    @property
    def stations(self) -> int:
        return self.fan_out**self.hops

    def route(self, hashes: np.ndarray, hop: int) -> HashPartitioner:
        """Return the partitioner for records with these 64-bit hashes at the zero-based `hop`."""
        return HashPartitioner(
            splitmix64(hashes + np.uint64(hop)) if hop else hashes, self.fan_out
        )

    def send(
        self, sender: int, partitioner: HashPartitioner, records: np.ndarray
    ) -> pa.Table:
        """Return one row per payload (`parcel`) with its `sender` and destination node (`bucket`)."""
        receivers = sender * self.fan_out % self.stations + partitioner.buckets
        senders = np.full(len(receivers), sender, np.int64)
        return pa.table(
            {
                "sender": senders,
                "bucket": receivers,
                "parcel": partitioner.pack(records),
            }
        )
