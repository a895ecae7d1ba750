"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialized:

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. Candidates are partitioned into *cells* of bounded size, colocating similar documents. Each task
   verifies the candidates within a cell and returns only enough edges to span its components.
3. This leaves the buckets that span multiple cells and multiple components. Documents with too many
   unique shingles to match anything are pruned with a count filter. The rest are compared in
   *tiles* of two cells, and only across different components.
4. Matching sets also share one of their rarest shingles (prefix filtering). A document in oversized
   buckets, such as a page with a common template, probes those shingles for matches instead.

No candidate is skipped, and the cost of a well-connected family is linear in its size. Only
documents that nearly match a family without joining it must be compared with all its members.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.llm.batches import to_list_array, map_texts
from matinee.llm.documents import select_texts, sanitized_text
from matinee.llm.sieve import attach_to_texts
from matinee.llm.superminhash import (
    compute_band_keys,
    hash_shingle_sets,
    compute_signatures,
)
from matinee.llm.union_find import find_roots
from matinee.operators.joins import attach
from matinee.operators.staging import Staged, materialize, stage

_DESCRIBED = ["set_id", "doc_id", "n_shingles", "family", "component_id"]


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents match if their Jaccard similarity is at least ``min_percent``.

    With the default bands, the LSH false negative rate is about one in a million at exactly 75%
    similarity, and about one in a billion at 80%. A task compares up to about ``tile_documents``
    documents or ``tile_shingles`` shingles; these two settings never affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 50
    band_rows: int = 5
    tile_documents: int = 128
    tile_shingles: int = 1 << 20

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(
                "All settings must be positive, and the percentage at most 100."
            )

    @property
    def load(self) -> Column:
        """Fraction of a tile's capacity used by a document with ``n_shingles`` shingles."""
        return greatest(
            col("n_shingles") / self.tile_shingles, lit(1 / self.tile_documents)
        )


def group_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle gets
    one shingle; a null or blank text gets none and never matches. Rows that share an id are treated
    as one document, which can match through any of their texts. A row with a null id never matches,
    has no component, and is kept.
    """
    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(docs, partial(_compute_sketches, resemblance), schema)
    )
    eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicate_fingerprints = _find_duplicate_keys(
        eligible, "fingerprint"
    ).withColumnRenamed("first_id", "parent")
    with_parents = attach(
        eligible, duplicate_fingerprints, "fingerprint", "left", spread_by=["doc_id"]
    )
    is_duplicate = coalesce(col("doc_id") > col("parent"), lit(False))

    near_edges = _find_near_duplicate_edges(
        docs, with_parents.where(~is_duplicate), resemblance
    )
    roots = find_roots(
        near_edges.union(with_parents.where(is_duplicate).select("doc_id", "parent"))
    )
    return _with_component(sketches.select("doc_id", "n_shingles"), roots).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per component of ``group_near_duplicates``, preserving all columns.

    The row with the smallest id is kept. If several rows share that id, the smallest text is used.
    """
    duplicate_ids = stage(
        group_near_duplicates(docs, resemblance)
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    rows = docs.select("doc_id", sanitized_text(), struct("*").alias("document"))
    join_on_doc_id = partial(attach_to_texts, rows, on=["doc_id"], spread_by=["text"])
    deduplicated_docs = (
        join_on_doc_id(duplicate_ids.frame.where("kept"), how="left_semi")
        .groupBy("doc_id")
        .agg(min_by("document", "text").alias("document"))
    )
    unique_docs = join_on_doc_id(duplicate_ids, how="left_anti")
    return unique_docs.select("document.*").union(
        deduplicated_docs.select("document.*")
    )


def _compute_sketches(resemblance: MinHashConfig, texts: pa.Array) -> dict:
    sets = hash_shingle_sets(texts, resemblance.shingle_words)
    n_bands = resemblance.n_bands
    band_keys = compute_band_keys(
        compute_signatures(sets, n_bands * resemblance.band_rows), n_bands
    )
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": to_list_array(band_keys.ravel(), [n_bands] * len(sets)),
    }


def _compute_shingle_sets(resemblance: MinHashConfig, texts: pa.Array) -> dict:
    sets = hash_shingle_sets(texts, resemblance.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    return {
        "n_shingles": sizes,
        "shingles": to_list_array(np.concatenate(sets).view(np.int64), sizes),
    }


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple documents, each with its smallest id as ``first_id``."""
    return (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )


def _with_component(df: DataFrame, roots: Staged) -> DataFrame:
    joined = attach(df, roots, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _find_near_duplicate_edges(
    docs: DataFrame, sketches: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return edges that span the components of documents with distinct shingle sets."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    # Similar documents tend to have the same minimum id across their shared buckets.
    candidates = (
        attach(entries, _find_duplicate_keys(entries, "bucket"), "bucket")
        .groupBy("doc_id")
        .agg(F.min("first_id").alias("family"), collect_set("bucket").alias("buckets"))
    )
    texts = attach_to_texts(select_texts(docs), candidates, ["doc_id"]).distinct()
    schema = "n_shingles bigint, shingles array<bigint>"
    sets = map_texts(
        texts,
        partial(_compute_shingle_sets, resemblance),
        schema,
        keeps=["family", "buckets"],
    )
    sets = materialize(
        sets.withColumn("set_id", monotonically_increasing_id()), columnar=True
    )

    # If a family needs several cells, assign each member to two so that the cells are connected.
    with_cells = _with_cell_count(sets, resemblance).withColumn(
        "cell", _hash_to_cell(deal=0)
    )
    with_tiles = with_cells.withColumns(
        {
            "tile": explode(array_distinct(array("cell", _hash_to_cell(deal=1)))),
            "component_id": col("doc_id"),
        }
    )
    roots = find_roots(_verify(with_tiles, resemblance))
    return roots.frame.union(
        _find_cross_cell_edges(_with_component(with_cells, roots), resemblance)
    )


def _with_cell_count(sets: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Add ``n_cells`` for each set's ``family``: 1 if it fits in a tile, else two per tile of load.

    This leaves room in each tile for a second assignment of members, or for a second cell.
    """
    cell_counts = sets.groupBy("family").agg(
        ceil(2 * F.sum(resemblance.load)).alias("n_cells")
    )
    with_counts = attach(
        sets, cell_counts.where("n_cells > 2"), "family", "left", spread_by=["doc_id"]
    )
    return with_counts.fillna({"n_cells": 1})


def _hash_to_cell(deal: int) -> Column:
    return xxhash64("family", pmod(xxhash64(lit(deal), "doc_id"), "n_cells"))


def _find_cross_cell_edges(sets: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return edges between candidates that share neither a cell nor a component."""
    band_members = stage(
        _with_candidate_counts(_find_unresolved_members(sets, resemblance)),
        columnar=True,
    )
    if not band_members.n_rows:
        return sets.select("doc_id", "component_id").limit(0)
    prefix_members = _with_candidate_counts(
        _build_prefix_buckets(sets, band_members.frame, resemblance)
    )
    members = _choose_probe_buckets(band_members.frame, prefix_members)
    # Give each large component dedicated cells, which never need to be compared with each other.
    remaining = members.select(*_DESCRIBED).distinct()
    loads = remaining.groupBy("component_id").agg(F.sum(resemblance.load).alias("load"))
    dedicated_family = when(col("load").isNotNull(), xxhash64("component_id"))
    regrouped = attach(
        remaining, loads.where("load > 1"), "component_id", "left"
    ).withColumn("family", coalesce(dedicated_family, "family"))
    cells = _with_cell_count(regrouped, resemblance).select(
        "set_id", _hash_to_cell(deal=0).alias("cell")
    )

    min_component = F.min("component_id")
    max_component = F.max("component_id")
    slices = materialize(
        attach(members, cells, "set_id")
        .groupBy("bucket", "cell")
        .agg(
            collect_list("set_id").alias("ids"),
            collect_list(when(col("probes"), col("set_id"))).alias("probing_ids"),
            bool_or("probes").alias("probes"),
            when(min_component == max_component, min_component).alias("sole"),
        )
    )
    # Joining through the bucket's other components avoids pairing two slices of the same component,
    # or two slices where neither probes.
    other_slices = slices.select(
        "bucket",
        col("cell").alias("other_cell"),
        struct(col("sole").alias("group"), "probes").alias("other"),
    )
    slice_group_pairs = attach(
        slices, other_slices.drop("other_cell").distinct(), "bucket"
    ).where(
        coalesce(col("sole") != col("other.group"), lit(True))
        & (col("probes") | col("other.probes"))
    )
    tile = xxhash64(least("cell", "other_cell"), greatest("cell", "other_cell"))
    required_ids = when(col("other.probes"), col("ids")).otherwise(col("probing_ids"))
    tile_assignments = (
        attach(slice_group_pairs, other_slices, ["bucket", "other"])
        .groupBy(tile.alias("tile"))
        .agg(array_distinct(flatten(collect_list(required_ids))).alias("ids"))
        .select("tile", explode("ids").alias("set_id"))
    )
    return _verify(attach(sets, tile_assignments, "set_id"), resemblance)


def _find_unresolved_members(sets: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return one row per (set, bucket) pair that could still produce a new edge."""
    members = sets.select(*_DESCRIBED, "cell", explode("buckets").alias("bucket"))
    is_mixed = (F.min("cell") < F.max("cell")) & (
        F.min("component_id") < F.max("component_id")
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"), F.min("n_shingles").alias("smallest"))
        .where("is_mixed")
    )
    members = attach(members, unresolved_buckets, "bucket")
    unique_shingle_counts = (
        attach(
            sets.select("set_id", "shingles"),
            members.select("set_id").distinct(),
            "set_id",
        )
        .select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(when(count("*") == 1, F.min("set_id")).alias("set_id"))
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )
    # Jaccard upper bound: at best, a match has every non-unique shingle and as few others as possible.
    max_overlap = col("n_shingles") - zeroifnull("n_private")
    min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    return materialize(
        attach(members, unique_shingle_counts, "set_id", "left")
        .where(100 * max_overlap >= resemblance.min_percent * min_union)
        .select(*_DESCRIBED, "bucket")
    )


def _with_candidate_counts(members: DataFrame) -> DataFrame:
    """Keep rows whose bucket has sets from other components, adding their count as ``n_rivals``."""
    component_counts = members.groupBy("bucket", "component_id").count()
    size_aggs = F.sum("count").alias("total"), F.max("count").alias("largest")
    mixed_buckets = (
        component_counts.groupBy("bucket").agg(*size_aggs).where("largest < total")
    )
    candidate_counts = attach(component_counts, mixed_buckets, "bucket").selectExpr(
        "bucket", "component_id", "total - count AS n_rivals"
    )
    return attach(members, candidate_counts, ["bucket", "component_id"])


def _build_prefix_buckets(
    sets: DataFrame, members: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return a ``bucket`` row for each shingle in a member's prefix, ordered rarest first.

    A match contains at least ``min_percent`` of a set's shingles, so it must share one in a prefix
    one longer than the remainder. Shingles unique to the set come first and need no rows.
    """
    distinct_members = stage(members.select(*_DESCRIBED).distinct())
    entries = attach(
        sets.select("set_id", "shingles"), distinct_members, "set_id", "left_semi"
    ).select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = (
        attach(
            entries, entries.groupBy("shingle").count().where("count > 1"), "shingle"
        )
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    min_overlap = ceil(col("n_shingles") * resemblance.min_percent / 100).cast("int")
    prefix = F.slice("shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)))
    prefix_members = distinct_members.frame.join(shared_shingles, "set_id").withColumn(
        "bucket", explode(prefix)
    )
    return materialize(prefix_members.drop("shared"), columnar=True)


def _choose_probe_buckets(
    band_members: DataFrame, prefix_members: DataFrame
) -> DataFrame:
    """Union band and prefix buckets. Each set ``probes`` the type with fewer candidates.

    Either type finds all of a set's matches, so a set with no candidates in one of them is dropped.
    """
    is_band = col("is_band")
    n_candidates = col("n_rivals")
    set_window = Window.partitionBy("set_id")
    band_cost, prefix_cost = (
        F.sum(when(cond, n_candidates)).over(set_window) for cond in (is_band, ~is_band)
    )
    combined = band_members.withColumn("is_band", lit(True)).unionByName(
        prefix_members.withColumn("is_band", lit(False))
    )
    flagged = combined.withColumn("probes", is_band == (band_cost <= prefix_cost))
    return materialize(flagged.dropna(subset="probes"), columnar=True)


def _verify(seated: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Check exact Jaccard similarity within each ``tile`` and return edges that merge components."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        initial_components = tile["component_id"].to_numpy()
        components = initial_components.copy()
        buckets = _DenseSetList(tile["buckets"])
        shingles = _DenseSetList(tile["shingles"])
        for row in range(1, len(components)):
            candidates = np.flatnonzero(components[:row] != components[row])
            candidates = candidates[buckets.overlaps(row, candidates) > 0]
            intersection = shingles.overlaps(row, candidates)
            union = shingles.sizes[row] + shingles.sizes[candidates] - intersection
            matches = candidates[100 * intersection >= resemblance.min_percent * union]
            to_merge = components[np.append(matches, row)]
            components[np.isin(components, to_merge)] = to_merge.min()
        is_changed = components != initial_components
        return pa.table(
            {"doc_id": initial_components[is_changed], "parent": components[is_changed]}
        )

    tiles = seated.select("tile", "component_id", "buckets", "shingles").groupBy("tile")
    return tiles.applyInArrow(find_spanning_edges, "doc_id bigint, parent bigint")


class _DenseSetList:
    """Dictionary-encoded sets built from a column of non-empty lists."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self._members = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1])
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``."""
        self._is_marked[self._members[row]] = True
        counts = [
            np.count_nonzero(self._is_marked.take(self._members[i])) for i in other_rows
        ]
        self._is_marked[self._members[row]] = False
        return np.array(counts, np.int64)
