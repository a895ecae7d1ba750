"""Cross-document deduplication of long passages, using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so any window-length repeat contains a whole
block of its source. The blocks are indexed, and every rolling window of block length probes the
index. Each hit is then extended in both directions: the full windows around it are compared with
those around all other hits, and runs of confirmed windows form the maximal repeats. Document pairs
are never generated, so the cost of a common passage is linear in its number of copies.

Shuffling one row per word would be too expensive. Instead, for each chunk of text, a task sends
each index shard one *packed row* of probes. A hash that recurs within the chunk is resolved locally
and probed only once, which also limits shard skew from frequent passages. Hits are returned as
packed rows too, partitioned by document id.

To keep packed rows large at any shard count, a task emits at most ``FAN_OUT`` of them per chunk.
With more shards, each row covers a range of shards and is repacked for narrower ranges in later
shuffle stages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    spark_partition_id,
)

from matinee.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    range_coverage_mask,
    map_batches,
    map_texts,
)
from matinee.llm.documents import select_texts
from matinee.llm.sieve import attach_to_texts
from matinee.llm.words import TokenizedTexts, is_in, is_duplicated, mix64
from matinee.operators.tiles import MAX_TASKS
from matinee.session import shuffle_partitions

FAN_OUT = 256

# Entry roles: an indexed block, a lookup probe, or a hit that was already resolved locally.
_BLOCK, _PROBE, _SETTLED = np.arange(3, dtype=np.uint8)

# Texts are keyed by id and content hash, since ids may not be unique. _PLACE locates one word.
_TEXT = ["doc_id", "variant"]
_PLACE = np.dtype([("doc_id", np.int64), ("variant", np.int32), ("position", np.int32)])
_PARCEL = "shard int, size bigint, keys binary, details binary, onward binary"
_RANGES = "doc_id bigint, variant int, ranges array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = 24 << 20
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a text with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using hashes of at least
    64 bits. All windows are evaluated against the original input. The result has ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` as half-open word ranges, and the remaining
    ``text`` with its original spacing. Each task handles probes for about ``shard_bytes`` of text.

    Null texts become empty. Repeats within a document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching: nothing is removed from them, and they cause no
    removals from other rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    block = (window + 1) // 2
    texts = select_texts(docs).withColumn("variant", F.hash("text"))
    with_ids = texts.where(col("doc_id").isNotNull())
    n_bytes = with_ids.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(n_bytes // shard_bytes, shuffle_partitions(docs.sparkSession))

    hits = _search(
        with_ids, partial(_build_block_entries, block), _matches_block, n_shards
    )
    candidates = attach_to_texts(
        with_ids, _merge_hit_ranges(hits, before=window - block, after=1), _TEXT
    )
    repeats = _search(
        candidates,
        partial(_build_window_entries, window),
        _seen_in_earlier_doc,
        n_shards,
    )
    with_spans = attach_to_texts(
        texts, _merge_hit_ranges(repeats, before=0, after=window), _TEXT, "left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("ranges", array()))
    schema = "n_words bigint, n_removed bigint, text string"
    return map_texts(with_spans, _cut, schema, reads=["spans"], keeps=["spans"])


class _Entries(NamedTuple):
    """Parallel arrays with the role, hash key and start location of each word window."""

    roles: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    def where(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))

    def parcels(self, target_shards: np.ndarray, width: int) -> pa.RecordBatch:
        """Pack the entries into one row per range of ``width`` shards, keyed by its first shard.

        Locations keep their order and are stored as byte planes for better compression.
        """
        shards = target_shards // width
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        shards, (roles, keys, locations) = width * shards[order].astype(
            np.int32
        ), self.where(order)
        final_shards = target_shards[order if width > 1 else []].astype(np.int32)
        payload = np.column_stack(
            [roles, locations.view(np.uint8).reshape(-1, _PLACE.itemsize)]
        )
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        compressed = (
            pa.compress(payload[part].T.tobytes(), "zstd", asbytes=True)
            for part in parts
        )
        return pa.record_batch(
            {
                "shard": shards[starts],
                "size": np.diff(starts, append=len(keys)),
                "keys": pa.array((keys[part].tobytes() for part in parts), pa.binary()),
                "details": pa.array(compressed, pa.binary()),
                "onward": pa.array(
                    (final_shards[part].tobytes() for part in parts), pa.binary()
                ),
            }
        )

    @classmethod
    def unpack(cls, packed: pa.Table) -> "_Entries":
        offsets = lengths_to_offsets(packed["size"].to_numpy())
        roles = np.empty(offsets[-1], np.uint8)
        locations = np.empty(offsets[-1], _PLACE)
        location_bytes = locations.view(np.uint8).reshape(-1, _PLACE.itemsize)
        for blob, (start, end) in zip(
            packed["details"].to_pylist(), pairwise(offsets.tolist())
        ):
            payload = pa.decompress(blob, (end - start) * (1 + _PLACE.itemsize), "zstd")
            planes = np.frombuffer(payload, np.uint8).reshape(-1, end - start)
            roles[start:end], location_bytes[start:end] = planes[0], planes[1:].T
        keys = b"".join(packed["keys"].to_pylist())
        return cls(roles, np.frombuffer(keys, f"u{len(keys) // len(roles)}"), locations)


def _search(
    texts: DataFrame, build_entries: Callable, is_hit: Callable, n_shards: int
) -> GroupedData:
    """Shuffle entries by hash to find the hits, then shuffle the hits by document id."""
    widths = _shard_range_widths(n_shards)

    def hash_doc_ids(entries: _Entries) -> np.ndarray:
        return mix64(entries.places["doc_id"].astype(np.uint64))

    def emit_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BATCH_BYTES):
            text_keys = np.column_stack([chunk[name] for name in _TEXT])
            _, distinct_rows = np.unique(text_keys, axis=0, return_index=True)
            entries, shard_keys = build_entries(chunk.take(distinct_rows))
            resolved = entries.roles == _SETTLED
            shard_keys[resolved], entries.keys[resolved] = (
                hash_doc_ids(entries.where(resolved)),
                0,
            )
            yield entries.parcels(shard_keys % n_shards, widths[0])

    def find_hits(packed: pa.Table) -> pa.Table:
        entries = _Entries.unpack(packed)
        hits = entries.where((entries.roles == _SETTLED) | is_hit(entries))
        keyless_hits = hits._replace(keys=np.zeros_like(hits.roles))
        return pa.table(keyless_hits.parcels(hash_doc_ids(hits) % n_shards, widths[0]))

    def group_by_shard(packed_df: DataFrame) -> GroupedData:
        return packed_df.repartitionById(min(n_shards, MAX_TASKS), "shard").groupBy(
            "shard"
        )

    def shuffle(packed_df: DataFrame) -> GroupedData:
        for width, next_width in pairwise(widths):
            # Spread repacking over the range's shards. A retried task picks the same shard.
            range_size = least(lit(width), n_shards - col("shard"))
            salted_shard = col("shard") + spark_partition_id() % range_size
            grouped = group_by_shard(packed_df.withColumn("shard", salted_shard))
            packed_df = grouped.applyInArrow(_make_repacker(next_width), _PARCEL)
        return group_by_shard(packed_df)

    return shuffle(
        shuffle(map_batches(texts, emit_entries, _PARCEL)).applyInArrow(
            find_hits, _PARCEL
        )
    )


def _shard_range_widths(n_shards: int) -> list[int]:
    """Return how many shards a packed row covers in each shuffle stage, ending with one."""
    n_stages = max(math.ceil(math.log2(n_shards) / math.log2(FAN_OUT)), 1)
    return [
        math.ceil(n_shards ** (1 / n_stages)) ** level
        for level in reversed(range(n_stages))
    ]


def _make_repacker(width: int) -> Callable[[pa.Table], pa.Table]:
    def repack(packed: pa.Table) -> pa.Table:
        target_shards = np.frombuffer(b"".join(packed["onward"].to_pylist()), np.int32)
        return pa.table(_Entries.unpack(packed).parcels(target_shards, width))

    return repack


def _build_block_entries(
    block: int, chunk: pa.RecordBatch
) -> tuple[_Entries, np.ndarray]:
    """Build entries and shard keys for all rolling windows of ``block`` words.

    Short keys are sufficient, since false positives are discarded when hits are extended.
    """
    words = TokenizedTexts(chunk["text"])
    starts, hashes = words.windows(block)
    locations = _encode_positions(chunk, words, starts)
    is_block = is_in(hashes, hashes[locations["position"] % block == 0])
    roles = np.where(is_block, _BLOCK, _PROBE)
    duplicates = np.flatnonzero(is_duplicated(hashes))
    representatives = duplicates[np.unique(hashes[duplicates], return_index=True)[1]]
    indices = np.concatenate([np.arange(len(hashes)), representatives])
    entries = _Entries(roles, hashes.astype(np.uint32), locations).where(indices)
    entries.roles[duplicates] = _SETTLED
    return entries, hashes[indices] >> 32


def _matches_block(entries: _Entries) -> np.ndarray:
    """Return a mask of both sides of each hit: the probing windows and the blocks they match."""
    is_hit = is_in(entries.keys, entries.keys[entries.roles == _BLOCK])
    is_hit[is_hit] = is_duplicated(entries.keys[is_hit])
    return is_hit


def _build_window_entries(
    window: int, chunk: pa.RecordBatch
) -> tuple[_Entries, np.ndarray]:
    """Build entries for full windows starting in ``ranges``, with a second hash as shard key."""
    words = TokenizedTexts(chunk["text"])
    starts, keys = words.windows(window)
    is_candidate = _in_ranges(words, chunk["ranges"])[starts]
    locations = _encode_positions(chunk, words, starts[is_candidate])
    entries = _Entries(np.full(len(locations), _PROBE), keys[is_candidate], locations)
    entries.roles[_seen_in_earlier_doc(entries)] = _SETTLED
    return entries, words.windows(window, seed=1)[1][is_candidate]


def _seen_in_earlier_doc(entries: _Entries) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    codes = pa.array(entries.keys).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, entries.places["doc_id"])
    return entries.places["doc_id"] > min_doc_ids[codes]


def _encode_positions(
    chunk: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> np.ndarray:
    rows = words.rows[starts]
    locations = np.empty(len(starts), _PLACE)
    for name in _TEXT:
        locations[name] = chunk[name].to_numpy()[rows]
    locations["position"] = starts - words.bounds[rows]
    return locations


def _merge_hit_ranges(hits: GroupedData, before: int, after: int) -> DataFrame:
    """Expand hits by ``before`` and ``after`` words and merge them into ``ranges`` per text."""

    def merge_ranges(packed: pa.Table) -> pa.Table:
        locations = _Entries.unpack(packed).places
        locations = locations[
            np.lexsort([locations[name] for name in reversed(_PLACE.names)])
        ]
        positions = locations["position"]
        is_new_text = np.append(True, locations[_TEXT][1:] != locations[_TEXT][:-1])
        is_new_range = is_new_text | np.append(
            True, np.diff(positions) > before + after
        )
        starts = np.maximum(positions[is_new_range] - before, 0)
        ends = positions[np.roll(is_new_range, -1)] + after
        ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        counts = np.diff(np.flatnonzero(is_new_text[is_new_range]), append=len(ranges))
        key_columns = {name: locations[name][is_new_text] for name in _TEXT}
        return pa.table(key_columns | {"ranges": to_list_array(ranges, counts)})

    return hits.applyInArrow(merge_ranges, _RANGES)


def _in_ranges(words: TokenizedTexts, ranges: pa.ListArray) -> np.ndarray:
    text_offsets = np.repeat(words.bounds[:-1], ranges.value_lengths())
    starts, ends = (
        text_offsets + field.to_numpy() for field in ranges.flatten().flatten()
    )
    return range_coverage_mask(starts, ends, len(words))


def _cut(texts: pa.Array, spans: pa.ListArray) -> dict:
    """Remove each span and its trailing whitespace from its text."""
    words = TokenizedTexts(texts)
    cleaned_texts = []
    for row, row_spans in enumerate(spans.to_pylist()):
        start, end = words.text_starts[row : row + 2]
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], end
        )
        bounds = [
            start,
            *(offsets[index] for span in row_spans for index in span.values()),
            end,
        ]
        cleaned_texts.append(
            b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
    n_removed = words.totals(_in_ranges(words, spans))
    return {"n_words": words.counts, "n_removed": n_removed, "text": cleaned_texts}
