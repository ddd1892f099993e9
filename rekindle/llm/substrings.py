"""Remove substrings that occur in an earlier document, by merging per-shard Burrows-Wheeler transforms.

A single corpus-wide suffix array would need one cluster-wide refinement pass per symbol. Instead, windows are first
partitioned by anchor (see `passages`) into buckets that can be indexed independently. Texts are hash-partitioned into
chunks, and the job alternates between chunk and bucket stages:

1. Each chunk lists its anchors, and each bucket reports which occur more than once. Only their windows can repeat.
2. Each chunk sends every distinct passage with a repeated anchor to its bucket, and records its local duplicates.
3. Each bucket builds and merges the transforms of its shards. The repeated intervals in the merged order identify the
   first document containing each window.
4. Each chunk removes the windows that first occur in an earlier document.

Hashes are used only for routing. Windows from different chunks are compared by their bytes during the merge, so the
result is exact. Stages exchange data as messages through the `mail` module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rekindle.errors import ConfigError
from rekindle.llm.arrays import (
    column,
    group_indices,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)
from rekindle.llm.bwt import END, smallest_owners
from rekindle.llm.documents import (
    repartition_by_chunk,
    document_id,
    assign_chunks,
    text_or_empty,
)
from rekindle.llm.mail import MESSAGE_SCHEMA, Mail, decode_messages
from rekindle.llm.passages import MAX_WINDOWS, TextChunk, Passages, find_unique_rows

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u4")])
_COPY_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4"), ("original", "<u4")])
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("start", "<u4"), ("windows", "u1"), ("doc_id", "<i8")]
)
# Resolve duplicate windows first, because the originals of duplicate passages may be made up of them.
_COPY_TOPICS = ("window copies", "passage copies")
_CHUNK_ROWS = 100_000
_RUN_BATCH_SIZE = 1 << 14


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype=dtype).view(np.ndarray)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _split_into_batches(records: np.ndarray) -> Iterable[np.ndarray]:
    return np.split(records, range(_RUN_BATCH_SIZE, len(records), _RUN_BATCH_SIZE))


def _deduplicate_passages(
    chunk: TextChunk, passages: Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct passages, and records mapping each duplicate's offset to its original's."""
    unique_indices, inverse = find_unique_rows(chunk.cells(passages))
    original_starts = passages.starts[unique_indices[inverse]]
    copies = _build_records(
        _COPY_DTYPE, passages.starts, passages.windows, original_starts
    )
    return unique_indices, copies[original_starts != passages.starts]


def _remove_repeated_windows(chunk: TextChunk, is_repeated: np.ndarray) -> pa.Table:
    """Remove the windows whose start offsets are flagged in `is_repeated`, returning one result row per text."""
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + chunk.window - 1
    text_indices = chunk.text_at(starts)
    is_span_start = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]

    sizes = np.diff(chunk.offsets)
    text_starts = chunk.offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], fields=list(_SPAN_TYPE)
    )
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(sizes))), spans
    )
    segment_lengths = np.diff(
        np.stack((starts, ends), axis=1).reshape(-1), prepend=0, append=chunk.size
    )
    kept_bytes = chunk.data[: chunk.size][
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_offsets = lengths_to_offsets(
        sizes - np.bincount(text_indices, ends - starts, len(sizes)).astype(np.int64)
    ).astype(np.int32)
    kept = pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
    )
    return pa.table([chunk.doc_ids, sizes, removed, kept], schema=_RESULT_SCHEMA)


@dataclass(frozen=True)
class _SubstringDedupStages:
    """Per-chunk and per-bucket stages of substring deduplication.

    An anchor's high 32 bits select its bucket, and its low 32 bits identify it within that bucket.
    """

    window: int
    buckets: int
    crowded_above: int
    shard_bytes: int
    merge_bytes: int
    mail: Mail

    @property
    def _passage(self) -> np.dtype:
        cells_field = ("cells", "u1", (self.window + MAX_WINDOWS,))
        return np.dtype(
            [cells_field, ("doc_id", "<i8"), ("start", "<u4"), ("anchor", "<u2")]
        )

    def _addresses(self, passages: Passages) -> np.ndarray:
        return (
            (passages.anchors >> 32) % self.buckets << 32
            | passages.anchors & 0xFFFFFFFF
        ).astype(np.int64)

    def list_anchors(self, chunk_id: int, texts: pa.Table) -> pa.Table:
        addresses, counts = np.unique(
            self._addresses(TextChunk(texts, self.window).passages()),
            return_counts=True,
        )
        return self.mail.post(
            chunk_id,
            "anchors",
            _build_records(_ANCHOR_DTYPE, addresses, counts),
            addresses >> 32,
        )

    def find_repeated_anchors(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        anchor_counts, chunk_ids = decode_messages(messages, "anchors", _ANCHOR_DTYPE)
        inverse = np.unique(anchor_counts["anchor"], return_inverse=True)[1]
        totals = np.bincount(inverse, anchor_counts["count"])[inverse]
        capped_counts = np.where(totals > self.crowded_above, self.crowded_above + 1, 2)
        responses = _build_records(
            _ANCHOR_DTYPE, anchor_counts["anchor"], capped_counts
        )
        return self.mail.post(
            bucket_id, "anchors", responses[totals > 1], chunk_ids[totals > 1]
        )

    def send_passages(
        self, chunk_id: int, texts: pa.Table, messages: pa.Table
    ) -> pa.Table:
        chunk, (responses, bucket_ids) = TextChunk(texts, self.window), decode_messages(
            messages, "anchors", _ANCHOR_DTYPE
        )
        repeated_addresses = bucket_ids << 32 | responses["anchor"]
        passages = chunk.passages()
        passages = passages.select(
            _is_in(self._addresses(passages), repeated_addresses)
        )
        unique_indices, passage_copies = _deduplicate_passages(chunk, passages)
        passages = passages.select(unique_indices)
        is_skewed = _is_in(
            self._addresses(passages),
            repeated_addresses[responses["count"] > self.crowded_above],
        )
        passages = chunk.scattered(passages, is_skewed)
        unique_indices, window_copies = _deduplicate_passages(chunk, passages)
        outgoing = passages.select(unique_indices)
        records = _build_records(
            self._passage,
            chunk.cells(outgoing),
            chunk.owners(outgoing.starts),
            outgoing.starts,
            outgoing.anchors,
        )
        # The duplicate mappings are routed back unchanged through the bucket with this chunk's id.
        copies_by_topic = zip(
            _COPY_TOPICS, (window_copies, passage_copies), strict=True
        )
        passthrough = [
            self.mail.post(chunk_id, topic, copies, np.full(len(copies), chunk_id))
            for topic, copies in copies_by_topic
        ]
        return pa.concat_tables(
            [
                self.mail.post(
                    chunk_id, "passages", records, self._addresses(outgoing) >> 32
                ),
                *passthrough,
            ]
        )

    def find_first_documents(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        passages, chunk_ids = decode_messages(messages, "passages", self._passage)
        responses = [np.empty(0, _FIRST_OCCURRENCE_DTYPE)]
        destinations = [chunk_ids[:0]]
        # Identical windows share an anchor, so a large bucket can be indexed in batches of anchors.
        for batch in group_indices(
            passages["anchor"].astype(np.int64)
            % (1 + passages.nbytes // self.merge_bytes)
        ):
            runs, passage_indices = self._first_documents(passages.take(batch))
            responses.append(runs)
            destinations.append(chunk_ids[batch[passage_indices]])
        passthrough = messages.filter(column(messages, "topic") != "passages").cast(
            MESSAGE_SCHEMA
        )
        first_occurrences = self.mail.post(
            bucket_id, "firsts", np.concatenate(responses), np.concatenate(destinations)
        )
        return pa.concat_tables([first_occurrences, passthrough])

    def _first_documents(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return runs of windows that first occur in the same document, and each run's passage index."""
        symbols = passages["cells"].astype(np.uint16) + 1
        window_counts = passages["cells"][:, -1].astype(np.int64)
        sizes = window_counts + self.window
        symbols[np.arange(len(sizes)), sizes - 1] = END
        text = symbols[np.arange(symbols.shape[1]) < sizes[:, None]]
        min_doc_ids = smallest_owners(
            text, np.repeat(passages["doc_id"], sizes), self.window, self.shard_bytes
        )

        first_doc_ids = min_doc_ids[
            concat_ranges(lengths_to_offsets(sizes)[:-1], window_counts)
        ]
        offsets = lengths_to_offsets(window_counts)[:-1]
        is_run_start = run_start_mask(first_doc_ids)
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        passage_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        starts = (
            passages["start"][passage_indices] + run_starts - offsets[passage_indices]
        )
        return (
            _build_records(
                _FIRST_OCCURRENCE_DTYPE,
                starts,
                np.diff(run_starts, append=len(first_doc_ids)),
                first_doc_ids[run_starts],
            ),
            passage_indices,
        )

    def remove_repeats(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = TextChunk(texts, self.window)
        # Texts are sorted by id, so a window's first document maps to the offset from which it counts as a duplicate.
        doc_ids = chunk.doc_ids.drop_null().to_numpy()
        repeat_cutoffs = np.full(chunk.size, chunk.size, np.uint32)
        for runs in _split_into_batches(
            decode_messages(messages, "firsts", _FIRST_OCCURRENCE_DTYPE)[0]
        ):
            next_doc_offsets = chunk.offsets[
                np.searchsorted(doc_ids, runs["doc_id"], side="right")
            ]
            repeat_cutoffs[concat_ranges(runs["start"], runs["windows"])] = np.repeat(
                next_doc_offsets, runs["windows"]
            )
        for topic in _COPY_TOPICS:
            for copies in _split_into_batches(
                decode_messages(messages, topic, _COPY_DTYPE)[0]
            ):
                original_offsets = concat_ranges(copies["original"], copies["windows"])
                repeat_cutoffs[concat_ranges(copies["start"], copies["windows"])] = (
                    repeat_cutoffs[original_offsets]
                )
        return _remove_repeated_windows(
            chunk, np.arange(chunk.size, dtype=np.uint32) >= repeat_cutoffs
        )


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = 50,
    *,
    chunk_bytes: int = 6 << 20,
    shard_bytes: int = 1 << 14,
    merge_bytes: int = 1 << 16,
    crowded_above: int = 100_000,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans as byte `start` and exclusive `end`,
    and the `kept` bytes, which may begin or end mid-character. Substrings are matched against the original input and
    never cross document boundaries. Repeats within a single document are kept.

    Each task holds about `chunk_bytes` of text, or one longer text. It merges about `merge_bytes` of passages at a
    time, from shards of `shard_bytes`. To limit skew, passages whose anchor occurs more than `crowded_above` times are
    redistributed as individual windows. With more than `fan_out` chunks, messages are relayed, which adds shuffles but
    avoids small messages. None of these tuning parameters affects the result.

    Null texts are treated as empty, and texts shorter than `window` are unchanged. Rows with the same id are not
    deduplicated against each other. Rows with a null id are unchanged and do not affect other rows. Other columns are
    ignored. Empty input produces empty output.
    """
    if (
        min(window, crowded_above, fan_out) < 2
        or min(chunk_bytes, shard_bytes, merge_bytes) < 1
    ):
        raise ConfigError(
            "window, crowded_above and fan_out must be at least 2, and the sizes at least 1"
        )
    texts_df = documents.select(
        document_id(), text_or_empty().cast("binary").alias("text")
    )
    chunked_df, num_chunks = assign_chunks(
        texts_df, F.length("text"), chunk_bytes, _CHUNK_ROWS
    )
    router = Mail.among(num_chunks, fan_out)
    stages = _SubstringDedupStages(
        window, num_chunks, crowded_above, shard_bytes, merge_bytes, router
    )

    def group_by_destination(df: DataFrame) -> GroupedData:
        return repartition_by_chunk(df, "to", router.stations).groupBy("to")

    def run_stage(
        groups: GroupedData | PandasCogroupedOps,
        stage: Callable[..., pa.Table],
        hop: int = 1,
    ) -> GroupedData:
        shuffled = group_by_destination(
            groups.applyInArrow(stage, from_arrow_schema(MESSAGE_SCHEMA))
        )
        if hop == router.hops:
            return shuffled
        return run_stage(
            shuffled,
            lambda key, messages: router.relay(key[0].as_py(), messages, hop),
            hop + 1,
        )

    # Three stages read the chunks, all reusing the same shuffle.
    chunks = group_by_destination(chunked_df.withColumnRenamed("chunk", "to"))
    anchors = run_stage(
        chunks, lambda key, texts: stages.list_anchors(key[0].as_py(), texts)
    )
    repeated_anchors = chunks.cogroup(
        run_stage(
            anchors,
            lambda key, messages: stages.find_repeated_anchors(
                key[0].as_py(), messages
            ),
        )
    )
    passages = run_stage(
        repeated_anchors,
        lambda key, texts, messages: stages.send_passages(
            key[0].as_py(), texts, messages
        ),
    )
    first_occurrences = chunks.cogroup(
        run_stage(
            passages,
            lambda key, messages: stages.find_first_documents(key[0].as_py(), messages),
        )
    )
    return first_occurrences.applyInArrow(
        lambda texts, messages: stages.remove_repeats(texts, messages),
        from_arrow_schema(_RESULT_SCHEMA),
    )
