"""All-to-all exchange of small records among numbered peers, with a bounded number of compressed messages per peer.

With direct peer-to-peer messaging, a large job would send nearly every record in its own message. Instead, records use
butterfly routing, with one hop per digit of the node id: each hop swaps that digit of the record's current node id with
the same digit of its routing tag. The tag starts as the destination id and therefore ends as the sender id.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard

from rekindle.llm.arrays import column, group_indices

MESSAGE_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "topic": pa.string(),
        "tags": pa.binary(),
        "records": pa.binary(),
    }
)


@dataclass(frozen=True)
class Mail:
    """A routing network of `radix ** hops` nodes, in which the lowest-numbered nodes are the peers."""

    radix: int
    hops: int

    @classmethod
    def among(cls, num_peers: int, fan_out: int) -> Mail:
        """Build the network with the fewest hops in which each node sends to at most `fan_out` nodes per hop."""
        hops = next(hops for hops in count(1) if fan_out**hops >= num_peers)
        return cls(next(radix for radix in count(1) if radix**hops >= num_peers), hops)

    @property
    def stations(self) -> int:
        return self.radix**self.hops

    def post(
        self,
        node_id: int,
        topic: str,
        records: np.ndarray,
        tags: np.ndarray,
        hop: int = 0,
    ) -> pa.Table:
        """Build the messages that route each record one hop from `node_id`. On hop 0, `tags` are destination ids."""
        stride = self.radix**hop
        offsets = (
            tags // stride % self.radix - node_id // stride % self.radix
        ) * stride
        compress = zstandard.ZstdCompressor(level=1).compress
        groups = group_indices(offsets)
        arrays = ((tags - offsets).astype("<i4"), records)
        payloads = (
            [compress(values.take(group).tobytes()) for group in groups]
            for values in arrays
        )
        next_nodes = [node_id + int(offsets[group[0]]) for group in groups]
        return pa.table(
            [next_nodes, [topic] * len(next_nodes), *payloads], schema=MESSAGE_SCHEMA
        )

    def relay(self, node_id: int, messages: pa.Table, hop: int) -> pa.Table:
        """Forward all records that a node received on the previous hop."""
        outgoing = []
        for topic in messages["topic"].unique().to_pylist():
            payload, tags = decode_messages(messages, topic, np.dtype("u1"))
            outgoing.append(
                self.post(
                    node_id,
                    topic,
                    payload.view(f"V{len(payload) // len(tags)}"),
                    tags,
                    hop,
                )
            )
        return pa.concat_tables(outgoing)


def decode_messages(
    messages: pa.Table, topic: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the records and routing tags of all messages on `topic`. After the last hop, the tags are sender ids."""
    messages, decompress = (
        messages.filter(column(messages, "topic") == topic),
        zstandard.ZstdDecompressor().decompress,
    )
    records, tags = (
        b"".join(map(decompress, messages[name].to_pylist()))
        for name in ("records", "tags")
    )
    return np.frombuffer(records, dtype), np.frombuffer(tags, "<i4").astype(np.int64)
