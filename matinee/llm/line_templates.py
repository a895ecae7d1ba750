"""Boilerplate line removal with a log-template parse tree, using only DataFrame functions.

Each line is routed through a fixed-depth tree, first by token count and then by each leading token.
Variable tokens, such as numbers and addresses, follow the wildcard branch. A *field* is a
(position, token) pair, and is *common* if it occurs in enough texts within that leaf.

Log parsers build a leaf's clusters sequentially, one line at a time. Here, all lines in a leaf are
compared with its most frequent fields, and the matching lines form a cluster. One additional level
handles templates that are a minority in their leaf. A line that may differ from its template in k
tokens is assigned to the branches of its k + 1 rarest fields, so a template's lines are grouped
under its rarest field, and each branch is compared with its own consensus. The number of steps is
independent of the input.

The body of a text recurs in all its near-duplicates, but that does not make it boilerplate.
Near-duplicates are therefore grouped into a *family*, which counts as one text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.functions.numeric import hash_bucket
from matinee.llm.documents import (
    WHITESPACE_CHARS,
    UNSPACED_SCRIPT_CHARS,
    text_key,
    select_texts,
    join_text_results,
)
from matinee.operators.joins import attach
from matinee.operators.staging import Staged, materialize, stage
from matinee.session import shuffle_partitions

WILDCARD = "<*>"

# Approximate upper bound on the lines per leaf that one task processes when counting fields.
_LINES_PER_SLICE = 5000
# Shingle size for near-duplicate detection: one changed token invalidates this many shingles.
_SHINGLE_TOKENS = 5

_VARIABLE_CHARS = r"0-9@/\\"
# In scripts without spaces a whole sentence is one token, so a variable ends at the next letter.
_VARIABLE_TOKEN_PATTERN = f"(?<![^ {UNSPACED_SCRIPT_CHARS}])(?=[^ {UNSPACED_SCRIPT_CHARS}{_VARIABLE_CHARS}]*+[{_VARIABLE_CHARS}])[^ {UNSPACED_SCRIPT_CHARS}]++"
_NON_WORD_CHARS = WHITESPACE_CHARS + _VARIABLE_CHARS
_PLAIN_WORD_PATTERN = (
    rf"(?<!\S)[^{_NON_WORD_CHARS}\p{{L}}]*+\p{{L}}[^{_NON_WORD_CHARS}]*+(?!\S)"
)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree ``depth``, in leading tokens, and thresholds for classifying boilerplate.

    A template must occur in at least ``min_texts`` distinct texts. Exact duplicates count once,
    because document deduplication handles those. If a template's lines differ in more than their
    variable tokens, each must match the most frequent tokens in at least ``min_shared_tokens``
    positions and in at least a ``min_similarity`` fraction of all positions.

    Near-duplicates also count once. A text joins the family of an earlier text if the recurring
    lines first seen there contain at least ``min_body_tokens`` tokens and make up at least
    ``copy_share`` of both texts, excluding the tokens around their variable fields.
    """

    depth: int = 2
    min_texts: int = 5
    min_similarity: float = 0.75
    min_shared_tokens: int = 5
    copy_share: float = 0.7
    min_body_tokens: int = 30

    def __post_init__(self):
        if self.depth < 0 or self.min_texts < 2:
            raise ValueError(
                "The depth cannot be negative, and recurring takes two texts or more."
            )
        if self.copy_share <= 0.5:
            raise ValueError("Near copies have more than half of their text in common.")

    @property
    def needed(self) -> Column:
        """Minimum number of a line's ``n_tokens`` that must match its template."""
        min_by_similarity = ceil(self.min_similarity * col("n_tokens")).cast("int")
        return least(
            greatest(min_by_similarity, lit(self.min_shared_tokens)), "n_tokens"
        )


def find_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring ``template`` and its count of distinct texts, ``n_texts``."""
    occurrences = materialize(_find_boilerplate_lines(docs, config))
    members = occurrences.select("cluster", "shape").distinct()
    tokens = _fetch_line_tokens(
        docs, occurrences.groupBy("shape").agg(_sample_line_location())
    ).distinct()
    return (
        occurrences.groupBy("cluster")
        .agg(count_distinct("text_key").alias("n_texts"))
        .join(_build_templates(members.join(tokens, "shape")), "cluster")
        .groupBy("template")
        .agg(F.max("n_texts").alias("n_texts"))
    )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
    count_as: str | None = "n_lines_dropped",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove lines that match recurring templates, preserving all document columns.

    With ``keep_first``, the text with the smallest id and its family keep a template's lines, so no
    content is lost from the corpus entirely. Null ids sort last, and ties are broken by text hash.
    The number of dropped lines is written to the ``count_as`` column, overwriting it if it exists.
    ``drop_emptied`` filters out documents that lost all their words.

    Lines are split on line feeds, and blank lines are always kept. Numeric rows and bare addresses
    are dropped only if their values recur. Null and empty texts are unchanged, and identical texts
    produce identical results.
    """
    lines_to_drop = _find_boilerplate_lines(docs, config)
    if keep_first:
        by_line = lines_to_drop.groupBy("text_key", "line_number", "family")
        lines_to_drop = by_line.agg(F.min("keeper").alias("keeper")).where(
            "family != keeper.family"
        )
    dropped_by_text = lines_to_drop.groupBy("text_key").agg(
        collect_set("line_number").alias("dropped")
    )
    text = col("document.text")
    dropped = col("dropped")
    remaining = array_except(sequence(lit(0), size("lines") - 1), dropped)
    cleaned = array_join(
        transform(remaining, lambda line_number: get("lines", line_number)), "\n"
    )
    cleaned_docs = (
        join_text_results(docs, dropped_by_text)
        .withColumn("lines", when(dropped.isNotNull(), split(text, "\n")))
        .withColumn("cleaned", when(dropped.isNull(), text).otherwise(cleaned))
    )
    document = col("document").withField("text", col("cleaned"))
    if count_as:
        document = document.withField(
            count_as, zeroifnull(array_size(dropped)).cast("bigint")
        )
    if drop_emptied:
        # Explode zero or one rows, since a filter would make Spark rebuild the text twice.
        should_keep = dropped.isNull() | col("cleaned").rlike(f"[^{WHITESPACE_CHARS}]")
        return cleaned_docs.select(
            inline(array_repeat(document, should_keep.cast("int")))
        )
    return cleaned_docs.select(document.alias("document")).select("document.*")


def _find_boilerplate_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the lines whose ``cluster`` occurs in enough families, each with its ``keeper``.

    Lines with identical tokens share a ``shape`` hash and are clustered as a unit.
    """
    paths = materialize(_hash_tree_paths(docs, config.depth), columnar=True)
    # Most leaves have one line. Counting first keeps the wider rows out of the shuffle.
    leaves = stage(
        paths.groupBy("leaf").count().where(col("count") >= config.min_texts)
    )
    lines = materialize(attach(paths, leaves, "leaf", "left_semi"), columnar=True)
    members = _cluster_shapes(
        stage(_aggregate_shapes(docs, lines), columnar=True), leaves, config
    )
    matched = attach(lines.drop("leaf"), members, "shape")
    by_occurrence = matched.groupBy(
        *(name for name in matched.columns if name != "doc_id")
    )
    occurrences = materialize(
        by_occurrence.agg(F.min("doc_id").alias("doc_id")), columnar=True
    )
    families = _assign_text_families(
        _filter_recurring_clusters(
            occurrences.withColumn("family", col("text_key")), config
        ),
        config,
    )
    with_families = attach(occurrences, families, "text_key", "left")
    return _filter_recurring_clusters(
        with_families.withColumn("family", coalesce("family", "text_key")), config
    )


def _hash_tree_paths(docs: DataFrame, depth: int) -> DataFrame:
    """Hash the tree path (``leaf``) and the full token list (``shape``) of each non-blank line."""
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, depth))
    line_cols = ["text_key", "doc_id", "text_bytes", "line_number", "line_bytes"]
    return (
        select_texts(docs, text_key())
        .withColumn("text_bytes", octet_length("text"))
        .select("*", posexplode(split("text", "\n")).alias("line_number", "line"))
        .where(col("line").rlike(f"[^{WHITESPACE_CHARS}]"))
        .withColumn("line_bytes", octet_length("line"))
        .select(*line_cols, _tokenize_line(col("line")).alias("tokens"))
        .select(*line_cols, leaf.alias("leaf"), xxhash64("tokens").alias("shape"))
    )


def _tokenize_line(line: Column) -> Column:
    """Split a line into tokens, masking variable tokens with the wildcard.

    A line with no plain words, such as a numeric row, is left unmasked: its values are its only
    content, and masking would make it identical to every other such line.
    """
    normalized = trim(regexp_replace(line, f"[{WHITESPACE_CHARS}]+", " "))
    masked = (
        when(~line.rlike(rf"[\x09-\x0D{_VARIABLE_CHARS}]"), line)
        .when(
            line.rlike(_PLAIN_WORD_PATTERN),
            regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, WILDCARD),
        )
        .otherwise(normalized)
    )
    return array_remove(split(masked, " "), "")


def _sample_line_location() -> Column:
    """Return an aggregate expression that picks the location of one line per group."""
    return F.min(struct("text_key", "line_number")).alias("at")


def _fetch_line_tokens(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``shape`` and ``tokens`` of the given lines, once per copy of their text."""
    line_numbers = locations.groupBy("at.text_key").agg(
        collect_list("at.line_number").alias("wanted")
    )
    return (
        join_text_results(select_texts(docs), line_numbers, "inner")
        .select("wanted", split("document.text", "\n").alias("lines"))
        .select("lines", explode("wanted").alias("line_number"))
        .select(_tokenize_line(get("lines", "line_number")).alias("tokens"))
        .select(xxhash64("tokens").alias("shape"), "tokens")
    )


def _aggregate_shapes(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each shape's ``leaf``, text count (``weight``), ``first_id`` and token ``codes``."""
    shapes = materialize(
        lines.groupBy("shape", "text_key")
        .agg(*(F.min(name).alias(name) for name in ("leaf", "doc_id", "line_number")))
        .groupBy("shape", "leaf")
        .agg(
            count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            _sample_line_location(),
        ),
        columnar=True,
    )
    codes = transform("tokens", lambda token: F.hash(token)).alias("codes")
    shape_codes = _fetch_line_tokens(docs, shapes).select("shape", codes)
    # A single aggregation both deduplicates the rows and joins the two sides.
    combined = shape_codes.unionByName(shapes.drop("at"), allowMissingColumns=True)
    merged = combined.groupBy("shape").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    return merged.withColumn("n_tokens", size("codes"))


def _cluster_shapes(
    shapes: Staged, leaves: Staged, config: TemplateTreeConfig
) -> DataFrame:
    """Assign shapes to clusters; ``n_fixed`` of a shape's ``n_tokens`` match its ``cluster``."""
    exact_clusters = shapes.frame.where(col("weight") >= config.min_texts).selectExpr(
        "shape AS cluster", "shape", "n_tokens", "n_tokens AS n_fixed"
    )
    candidates = stage(_with_common_fields(shapes, leaves, config), columnar=True)
    if not candidates.n_rows:
        return exact_clusters
    leaf_clusters = materialize(
        _filter_consensus_shapes(
            candidates.frame.withColumnRenamed("leaf", "cluster"), config
        )
    )
    branches = materialize(
        _find_unresolved_branches(candidates.frame, leaf_clusters, config)
    )
    return exact_clusters.union(leaf_clusters).union(
        _filter_consensus_shapes(branches.join(candidates.frame, "shape"), config)
    )


def _with_common_fields(
    staged_shapes: Staged, leaves: Staged, config: TemplateTreeConfig
) -> DataFrame:
    """Add common ``fields``, rarest first, keeping only shapes with enough to match a template."""

    def explode_fields(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("codes").alias("position", "code"))
        field = shiftleft(col("position").cast("bigint"), 32) + pmod("code", 1 << 32)
        return exploded.withColumn("field", field).drop("codes", "position", "code")

    shapes = staged_shapes.frame
    n_partitions = shuffle_partitions(staged_shapes.frame.sparkSession)
    slice_size = min(staged_shapes.n_rows // n_partitions + 1, _LINES_PER_SLICE)
    n_slices = ceil(col("count") / slice_size)
    support = col("support")
    # A leaf that fits in one slice is aggregated locally, so its rare fields are never shuffled.
    sliced = (
        attach(shapes, leaves, "leaf", spread_by=["shape"])
        .withColumn("slice", when(n_slices > 1, hash_bucket(n_slices, "shape")))
        .select("leaf", "slice", "weight", "codes")
        .repartition(n_partitions, "leaf", "slice")
    )
    common_fields = stage(
        explode_fields(sliced)
        .groupBy("leaf", "slice", "field")
        .agg(F.sum("weight").alias("support"))
        .where(col("slice").isNotNull() | (support >= config.min_texts))
        .groupBy("leaf", "field")
        .agg(F.sum(support).alias("support"))
        .where(support >= config.min_texts)
    )
    with_counts = attach(
        shapes, common_fields.frame.groupBy("leaf").count(), "leaf", spread_by=["shape"]
    )
    return (
        attach(
            explode_fields(with_counts.where(col("count") >= config.needed)),
            common_fields,
            ["leaf", "field"],
        )
        .groupBy("leaf", "shape", "weight", "first_id", "n_tokens")
        .agg(
            sort_array(collect_list(struct(support, "field")))["field"].alias("fields")
        )
        .where(size("fields") >= config.needed)
    )


def _filter_consensus_shapes(
    candidates: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep shapes that match their cluster's most frequent fields; ties go to the earlier field."""
    consensus = (
        candidates.select(
            "cluster", "weight", "first_id", explode("fields").alias("field")
        )
        .groupBy("cluster", "field")
        .agg(F.sum("weight").alias("support"), F.min("first_id").alias("first_id"))
        .where(col("support") >= config.min_texts)
        .groupBy("cluster", shiftright("field", 32))
        .agg(
            F.min(struct(-col("support"), "first_id", "field"))["field"].alias("field")
        )
        .groupBy("cluster")
        .agg(collect_list("field").alias("majority"))
    )
    n_fixed = size(array_intersect("fields", "majority")).alias("n_fixed")
    return (
        attach(candidates, consensus, "cluster", spread_by=["shape"])
        .select("cluster", "shape", "n_tokens", n_fixed)
        .where(col("n_fixed") >= config.needed)
    )


def _find_unresolved_branches(
    shapes: DataFrame, resolved: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the ``cluster`` and ``shape`` rows of branches that contain an unresolved shape.

    A branch's id is a hash of its shapes, so branches with identical shapes are compared only once.
    """
    rarest_fields = F.slice("fields", 1, size("fields") - config.needed + 1)
    entries = shapes.join(resolved.select("shape", "n_fixed"), "shape", "left").select(
        "leaf", "shape", "weight", "n_fixed", explode(rarest_fields).alias("field")
    )
    is_unresolved = (F.sum("weight") >= config.min_texts) & bool_or(
        col("n_fixed").isNull()
    )
    branches = (
        entries.groupBy("leaf", "field")
        .agg(
            xxhash64(bit_xor("shape")).alias("cluster"), is_unresolved.alias("is_open")
        )
        .where("is_open")
    )
    return (
        attach(entries, branches, ["leaf", "field"])
        .select("cluster", "shape")
        .distinct()
    )


def _filter_recurring_clusters(
    occurrences: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep occurrences of clusters found in enough families, with the first text as ``keeper``."""
    is_id_null = col("doc_id").isNull().alias("lacks_id")
    sort_key = struct(is_id_null, "doc_id", "text_key", "text_bytes", "family")
    clusters = (
        occurrences.groupBy("cluster")
        .agg(
            count_distinct("family").alias("n_families"),
            F.min(sort_key).alias("keeper"),
        )
        .where(col("n_families") >= config.min_texts)
    )
    return attach(occurrences, clusters.drop("n_families"), "cluster")


def _assign_text_families(
    occurrences: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Map each ``text_key`` made up mostly of one keeper's lines to that keeper, as ``family``."""
    n_invalidated = _SHINGLE_TOKENS * (col("n_tokens") - col("n_fixed"))
    n_intact = F.max(greatest(col("n_tokens") - n_invalidated, lit(0)))
    shared_bytes = F.sum(col("n_intact") / col("n_tokens") * col("line_bytes"))
    overlap_ratio = shared_bytes / greatest("text_bytes", "keeper.text_bytes")
    is_near_duplicate = (overlap_ratio >= config.copy_share) & (
        F.sum("n_intact") >= config.min_body_tokens
    )
    return (
        occurrences.groupBy(
            "text_key", "text_bytes", "line_number", "line_bytes", "n_tokens"
        )
        .agg(F.min("keeper").alias("keeper"), n_intact.alias("n_intact"))
        .groupBy("text_key", "text_bytes", "keeper")
        .agg(is_near_duplicate.alias("is_copy"))
        .where("is_copy")
        .select("text_key", col("keeper.text_key").alias("family"))
    )


def _build_templates(members: DataFrame) -> DataFrame:
    """Build each cluster's ``template`` from the majority token per position, or the wildcard."""
    has_majority = 2 * F.max("count") > F.sum("count")
    sorted_tokens = sort_array(collect_list(struct("position", "token")))
    return (
        members.select("cluster", posexplode("tokens").alias("position", "token"))
        .groupBy("cluster", "position", "token")
        .count()
        .groupBy("cluster", "position")
        .agg(
            when(has_majority, max_by("token", "count"))
            .otherwise(WILDCARD)
            .alias("token")
        )
        .groupBy("cluster")
        .agg(array_join(sorted_tokens["token"], " ").alias("template"))
    )
