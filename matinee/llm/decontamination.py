"""Detect benchmark contamination in a corpus using spaced seeds and only DataFrame functions.

A *seed* hashes the words that a fixed mask selects from a short span, so it tolerates substitutions
at the other positions. Corpus seeds are joined with benchmark seeds, and the two texts are then
compared word by word around each hit. An item that requires an exact match has a single seed
instead, the hash of all its words.

A seed that occurs several times in the benchmark, such as in an instruction prefixed to every item,
does not fan out to every occurrence. The item words around it are hashed into *match signatures*
(the ``class`` column), one per combination of enough matching words, and a text is compared only
with the first item for each signature it shares. The cost per text therefore depends on its own
length, not on how many items share a passage.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matinee.llm.documents import (
    UNSPACED_SCRIPT_CHARS,
    map_results_to_doc_ids,
    text_key,
    sanitized_text,
    join_text_results,
)
from matinee.llm.sieve import split_by_membership
from matinee.operators.joins import attach
from matinee.operators.staging import Staged, stage

_IN_WORDS = r"\p{L}\p{M}\p{N}"
# Fast path: nearly all code points are below the first unspaced script and skip the slower check.
_WORD = rf"[[\x00-෿[^{UNSPACED_SCRIPT_CHARS}]]&&[{_IN_WORDS}]]++|[{_IN_WORDS}]\p{{M}}*+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Leak criteria: ``window`` aligned words, of which at most ``substitutions`` differ.

    Words are case-insensitive runs of letters and digits, or single characters of a script without
    spaces. An item with fewer words than the required number of matches leaks only if it appears in
    full. An item shorter than every mask and with fewer than ``min_chars`` word characters is
    marked ``is_slight``: it is detected like any other but reported separately, because it can
    match by chance. The masks must be lossless: for any placement of the substitutions, at least
    one mask still matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")
    min_chars: int = 20

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and has a one at either end."
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss overlaps with substitutions at {substituted}."
                )

    @property
    def enough(self) -> int:
        """Minimum number of matching words in a window."""
        return self.window - self.substitutions


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the overlap's zero-based word offset in each text
    (``doc_start``, ``item_start``), its length ``n_words``, the number of matching words
    ``n_equal``, and the item's ``is_slight`` flag. A passage or full text shared by several items
    is reported under the smallest of their ids.
    """
    return map_results_to_doc_ids(
        docs, _find_leaks_by_text(docs, benchmark, overlap)
    ).where("n_words > 0")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the ``n_items`` leaked, and the best match per document.

    ``item_id`` is the item with the most matching words, ``n_equal``; ties go to the smallest id.
    A passage shared by several items is attributed to the first of them. Items marked ``is_slight``
    are counted only in ``n_slight_items``. Null and empty texts are clean, null and empty items
    match nothing, and an empty benchmark flags nothing. The result depends only on the text, so
    rows with null or duplicate ids are checked too.
    """
    is_slight = col("is_slight")
    item_key = col("item_key")
    best_match = F.min(
        when(~is_slight, struct((-col("n_equal")).alias("rank"), "item_id"))
    )
    summary = (
        _find_leaks_by_text(docs, benchmark, overlap)
        .groupBy("text_key")
        .agg(
            count_distinct(when(~is_slight, item_key)).alias("n_items"),
            count_distinct(when(is_slight, item_key)).alias("n_slight_items"),
            best_match["item_id"].alias("item_id"),
            (-best_match["rank"]).alias("n_equal"),
        )
    )
    return map_results_to_doc_ids(docs, summary).select(
        "doc_id",
        col("n_equal").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("n_equal").alias("n_equal"),
        zeroifnull("n_slight_items").alias("n_slight_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    drop_slight: bool = False,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, with all their columns.

    With ``drop_slight``, also drop rows that match an item marked ``is_slight``.
    """
    leaks = _find_leaks_by_text(docs, benchmark, overlap)
    contaminated_keys = (
        leaks.where(lit(drop_slight) | ~col("is_slight")).select("text_key").distinct()
    )
    return join_text_results(docs, contaminated_keys, "left_anti").select("document.*")


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    n_words = size("item_words")
    is_short = n_words < min(map(len, overlap.masks))
    has_few_chars = F.length(array_join("item_words", "")) < overlap.min_chars
    items = stage(
        benchmark.groupBy(_tokenize_words(sanitized_text()).alias("item_words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_key", xxhash64("item_words"))
        .withColumn("is_slight", is_short & has_few_chars)
        .withColumn(
            "short_length", when(n_words.between(1, overlap.enough - 1), n_words)
        ),
        short_lengths=collect_set("short_length"),
    )
    alignments = stage(_find_candidate_alignments(docs, items, overlap))
    candidate_docs = join_text_results(
        docs.select("doc_id", sanitized_text()), alignments, "inner"
    )
    # Keep only the words around each document's hits. Duplicate texts yield identical excerpts.
    excerpt_words = F.slice(
        "words", col("doc_first") + 1, col("doc_end") - col("doc_first")
    )
    excerpts = (
        candidate_docs.select(
            "text_key",
            "alignments",
            _tokenize_words(col("document.text")).alias("words"),
        )
        .select("text_key", "words", inline("alignments"))
        .select(
            "text_key",
            "item_key",
            "shift",
            "doc_first",
            excerpt_words.alias("doc_words"),
        )
    )
    return _verified(attach(excerpts, items, "item_key"), overlap).distinct()


def _find_candidate_alignments(
    docs: DataFrame, items: Staged, overlap: OverlapConfig
) -> DataFrame:
    """For each text with seed hits, return the candidate items, shifts and word ranges to verify.

    The number of alignments per word of the text is bounded, regardless of the benchmark's size.
    """
    contiguous_masks = tuple(
        "1" * length for length in sorted(items.totals["short_lengths"])
    )
    long_items = items.frame.where(col("short_length").isNull())
    seeds = _extract_seeds(long_items, "item_key", col("item_words"), overlap.masks)
    for mask in contiguous_masks:
        short_items = items.frame.where(col("short_length") == len(mask))
        seeds = seeds.unionByName(
            _extract_seeds(short_items, "item_key", col("item_words"), (mask,))
        )
    unique_location = when(count("*") == 1, F.min(struct("item_key", "position")))
    seed_index = stage(
        seeds.where("seed IS NOT NULL")
        .groupBy("seed")
        .agg(unique_location.alias("place"))
    )
    texts = docs.select(text_key(), sanitized_text())
    probes = _extract_seeds(
        texts,
        "text_key",
        _tokenize_words(col("text")),
        (*overlap.masks, *contiguous_masks),
    )
    candidate_probes, _ = split_by_membership(probes, seed_index.frame, "seed")
    is_shared = col("item_key").isNull()
    hits = stage(
        _group_hits_by_shift(attach(candidate_probes, seed_index, "seed")),
        n_shared=count_if(is_shared),
    )
    resolved_hits = hits.frame.where(~is_shared)
    if hits.totals["n_shared"]:
        shared_seeds = attach(seeds, seed_index, "seed").where("place IS NULL")
        signature_hits = _find_signature_hits(
            docs, hits.frame.where(is_shared), items, shared_seeds, overlap
        )
        resolved_hits = resolved_hits.union(_group_hits_by_shift(signature_hits))
    doc_first = greatest(F.min("first_hit") - overlap.window, "shift", lit(0))
    alignment = struct("item_key", "shift", "doc_first", "doc_end")
    return (
        resolved_hits.groupBy("text_key", "item_key", "shift")
        .agg(
            doc_first.alias("doc_first"),
            (F.max("last_hit") + overlap.window).alias("doc_end"),
        )
        .groupBy("text_key")
        .agg(collect_list(alignment).alias("alignments"))
    )


def _group_hits_by_shift(hits: DataFrame) -> DataFrame:
    """Return each alignment's first and last hit. Hits with a null ``place`` stay separate."""
    shift = col("position") - zeroifnull("place.position")
    return hits.groupBy("text_key", "place.item_key", shift.alias("shift")).agg(
        F.min("position").alias("first_hit"), F.max("position").alias("last_hit")
    )


def _find_signature_hits(
    docs: DataFrame,
    shared_hits: DataFrame,
    items: Staged,
    shared_seeds: DataFrame,
    overlap: OverlapConfig,
) -> DataFrame:
    """Find signature matches around shared seeds, each with the first matching item's ``place``."""
    item_positions = shared_seeds.groupBy("item_key").agg(
        collect_set("position").alias("seeded")
    )
    item_signatures = _with_match_signatures(
        item_positions.join(items.frame, "item_key"), col("item_words"), overlap
    )
    sort_key = struct(col("item_id").isNull(), "item_id", "item_key", "position")
    first_location = min_by(struct("item_key", "position"), sort_key)
    signature_index = stage(
        item_signatures.groupBy("class").agg(first_location.alias("place"))
    )
    text_positions = shared_hits.groupBy("text_key").agg(
        collect_set("first_hit").alias("seeded")
    )
    candidate_docs = join_text_results(
        docs.select("doc_id", sanitized_text()), text_positions, "inner"
    )
    probes = _with_match_signatures(
        candidate_docs, _tokenize_words(col("document.text")), overlap
    )
    candidate_probes, _ = split_by_membership(
        probes.select("text_key", "position", "class"), signature_index.frame, "class"
    )
    return attach(candidate_probes, signature_index, "class")


def _with_match_signatures(
    df: DataFrame, words: Column, overlap: OverlapConfig
) -> DataFrame:
    """Add a ``class`` signature per combination of enough words that can cover a ``seeded`` seed.

    The signature hashes those words and their offsets from the first, which is at ``position``.
    """
    max_lookback = overlap.window - min(map(len, overlap.masks))
    starts = transform(
        "seeded", lambda pos: sequence(greatest(pos - max_lookback, lit(0)), pos)
    )
    offset_combos = combinations(range(1, overlap.window), overlap.enough - 1)
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, (0, *combo)))})" for combo in offset_combos
    )
    position = col("position")
    offsets = col("offsets")
    selected_hashes = [
        get("hashes", position + offsets[i]) for i in range(overlap.enough)
    ]
    return (
        df.withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("position", explode_outer(array_distinct(flatten(starts))))
        .withColumn("offsets", explode(expr(f"array({offsets_sql})")))
        .where(selected_hashes[-1].isNotNull())
        .withColumn("class", xxhash64(offsets, *selected_hashes))
    )


def _extract_seeds(
    df: DataFrame, key: str, words: Column, masks: tuple[str, ...]
) -> DataFrame:
    """Return a ``seed`` per mask and ``position``, null where the mask extends past the end."""
    hashes = col("hashes")
    position = col("position")

    def compute_seed(mask: str) -> Column:
        selected_hashes = (
            get(hashes, position + offset) for offset in _mask_offsets(mask)
        )
        in_bounds = position + len(mask) <= size(hashes)
        return when(in_bounds, xxhash64(lit(mask), *selected_hashes))

    # A non-outer explode would make Spark evaluate the array twice, once to check if it is empty.
    return (
        df.select(key, transform(words, lambda word: xxhash64(word)).alias("hashes"))
        .select(key, hashes, posexplode_outer(hashes).alias("position", "word_hash"))
        .select(key, position, explode(array(*map(compute_seed, masks))).alias("seed"))
    )


def _verified(candidates: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep the alignments with enough matching words in one window, and compute their spans."""
    aligned_item_words = F.slice(
        "item_words", col("doc_first") - col("shift") + 1, size("doc_words")
    )
    match_flags = zip_with(
        "doc_words",
        aligned_item_words,
        lambda doc_word, item_word: doc_word == item_word,
    )
    match_positions = col("equal")
    min_matches = col("needed")
    start_ranks = col("openers")

    def rank_if_window_start(position: Column, rank: Column) -> Column:
        return when(
            get(match_positions, rank + min_matches - 1) - position < overlap.window,
            rank,
        )

    first_rank = array_min(start_ranks)
    last_rank = array_max(start_ranks) + min_matches - 1
    first_pos = get(match_positions, first_rank)
    last_pos = get(match_positions, last_rank)
    leak = struct(
        (col("doc_first") + first_pos).alias("doc_start"),
        (col("doc_first") + first_pos - col("shift")).alias("item_start"),
        (last_pos - first_pos + 1).alias("n_words"),
        (last_rank - first_rank + 1).alias("n_equal"),
    )
    # Explode zero or one rows, since a filter would be pushed down into the nested array functions.
    leak_or_empty = F.slice(array(leak), 1, size(start_ranks))
    return (
        candidates.withColumn("needed", least(size("item_words"), lit(overlap.enough)))
        .withColumn(
            "equal",
            array_compact(
                transform(match_flags, lambda is_match, i: when(is_match, i))
            ),
        )
        .withColumn(
            "openers", array_compact(transform(match_positions, rank_if_window_start))
        )
        .select("text_key", "item_key", "item_id", inline(leak_or_empty), "is_slight")
    )


def _tokenize_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)
