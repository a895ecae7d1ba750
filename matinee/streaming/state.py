"""Stateful streaming operators backed by Spark's state store.

A batch reads and writes state only for the keys it touches; for histories, a key is a hash bucket
of users. There is no watermark or state eviction, so late rows are never dropped.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matinee.functions.numeric import hash_bucket
from matinee.operators.cleaning import PAIR_KEYS

# The per-key Python call costs far more than processing one user's few rows, so users are hashed
# into this many buckets. Changing the number makes existing checkpoints incompatible.
_BUCKETS = 1 << 14

_ENTRY = np.dtype(
    [("user_id", "<i8"), ("order", "<i8"), ("movie_id", "<i8"), ("rating", "<f8")]
)
_HISTORIES = (
    "user_id bigint, order bigint, movie_id bigint, rating double, is_current boolean"
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def track_first_ratings(
    ratings: DataFrame, keys: Sequence[str] = tuple(PAIR_KEYS)
) -> DataFrame:
    """Emit the ``keys`` whose lowest ``rating_id`` arrived in this batch, with that ``rating``.

    For late arrivals, ``original_rating`` is the rating emitted in the key's first batch.
    State per key has a fixed size, and rows are partially aggregated before the shuffle.
    """
    first = F.min(struct("rating_id", "batch_time", "rating"))
    original = F.min(struct("batch_time", "rating_id", "rating"))
    now = F.max("batch_time")
    return (
        ratings.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            first["rating"].alias("rating"),
            when(original["batch_time"] < now, original["rating"]).alias(
                "original_rating"
            ),
            (first["batch_time"] == now).alias("is_new"),
        )
        .where("is_new")
        .drop("is_new")
    )


def track_history_changes(
    ratings: DataFrame, by: str, keep: int | None = None
) -> DataFrame:
    """Emit the full old and new history of each user changed by a batch, flagged by ``is_current``.

    A history holds one ``rating`` per ``movie_id``, the one with the lowest value in column ``by``,
    so its size is bounded by the catalog. ``keep`` truncates it to that many lowest entries.
    Nothing is emitted for a user whose new rows are all duplicates or sort too late to be retained.
    """

    def deduplicate_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            deduped = batch.sort_values(list(_ENTRY.names)).drop_duplicates(PAIR_KEYS)
            yield deduped if keep is None else deduped.groupby("user_id").head(keep)

    def update_state(
        bucket: tuple[int], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = np.frombuffer(state.get[0] if state.exists else b"", _ENTRY)
        for batch in batches:
            incoming = np.rec.fromarrays(
                [batch[name].to_numpy() for name in _ENTRY.names], _ENTRY
            )
            after = _lowest_per_movie(np.concatenate([after, incoming]), keep)
        if after.tobytes() != before.tobytes():
            state.update((after.tobytes(),))
            combined = np.concatenate([before, after])
            changed = np.flatnonzero(
                np.isin(combined["user_id"], _singleton_entries(combined)["user_id"])
            )
            columns = {name: combined[name][changed] for name in _ENTRY.names}
            yield pd.DataFrame(columns | {"is_current": changed >= len(before)})

    entries = ratings.select(*PAIR_KEYS, col(by).alias("order"), "rating")
    no_timeout = GroupStateTimeout.NoTimeout
    # Deduplicate before the shuffle so that a burst of repeated ratings can't skew one task.
    return (
        entries.mapInPandas(deduplicate_batches, entries.schema)
        .withColumn("bucket", hash_bucket(_BUCKETS, "user_id"))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state, _HISTORIES, "entries binary", "update", no_timeout
        )
        .withColumnRenamed("order", by)
    )


def _lowest_per_movie(entries: np.ndarray, keep: int | None) -> np.ndarray:
    """Return the lowest-``order`` entry per (user, movie), sorted, at most ``keep`` per user."""
    by_pair = entries[
        np.lexsort([entries[name] for name in ("rating", "order", *PAIR_KEYS[::-1])])
    ]
    users = by_pair["user_id"]
    movies = by_pair["movie_id"]
    is_first = np.ones(len(by_pair), bool)
    is_first[1:] = (users[1:] != users[:-1]) | (movies[1:] != movies[:-1])
    deduped = by_pair[is_first]
    ordered = deduped[np.lexsort([deduped["order"], deduped["user_id"]])]
    if keep is None:
        return ordered
    ranks = np.arange(len(ordered)) - np.searchsorted(
        ordered["user_id"], ordered["user_id"]
    )
    return ordered[ranks < keep]


def _singleton_entries(entries: np.ndarray) -> np.ndarray:
    """Return the entries that occur exactly once."""
    as_bytes = entries.view(f"V{_ENTRY.itemsize}")
    _, indices, counts = np.unique(as_bytes, return_index=True, return_counts=True)
    return entries[indices[counts == 1]]
