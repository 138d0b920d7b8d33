"""Test that multi-hop routing co-locates equal records and bounds each node's fan-in."""

import numpy as np
import pytest

from vialflow.llm.arrays import hash_multipliers
from vialflow.llm.parcels import unpack_records
from vialflow.llm.relays import RelayNetwork


@pytest.mark.parametrize(
    ("stations", "most", "expected"),
    [
        (1, 2, (1, 1)),
        (8, 8, (8, 1)),
        (9, 8, (3, 2)),
        (125, 5, (5, 3)),
        (126, 5, (4, 4)),
    ],
)
def test_network_minimizes_hops_for_max_fan_out(stations, most, expected):
    assert RelayNetwork.joining(stations, most) == RelayNetwork(*expected)


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least two"):
        RelayNetwork.joining(5, 1)


@pytest.mark.parametrize(
    "network", [RelayNetwork(5, 1), RelayNetwork(4, 2), RelayNetwork(3, 3)]
)
def test_record_reaches_same_node_from_any_source(network):
    records = hash_multipliers(3000, seed=1)
    records_by_node = dict.fromkeys(range(network.stations), records)
    for hop in range(network.hops):
        received = {node: [] for node in records_by_node}
        for sender, node_records in records_by_node.items():
            sent = network.send(sender, network.route(node_records, hop), node_records)
            values, offsets = unpack_records(sent, np.uint64)
            for receiver, batch in zip(
                sent["bucket"].to_pylist(), np.split(values, offsets[1:-1])
            ):
                received[receiver].append(batch)
        assert {len(batches) for batches in received.values()} == {network.fan_out}
        records_by_node = {
            node: np.unique(np.concatenate(batches))
            for node, batches in received.items()
        }
    assert sorted(np.concatenate(list(records_by_node.values()))) == sorted(records)
    assert (
        max(map(len, records_by_node.values())) < 1.4 * len(records) / network.stations
    )
