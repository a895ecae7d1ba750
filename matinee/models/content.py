"""Content-based model: TF-IDF vectors of genre tags, and user profiles in the same vector space.

A vector is a row with sorted ``terms`` and their L2-normalized ``weights``. Movie vectors don't
depend on ratings, so this model also covers cold-start movies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    ln,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matinee.functions.genres import tokenize_genres
from matinee.functions.numeric import hash_bucket, score_order, score_sort_key
from matinee.functions.vectors import dot, norm, scaled
from matinee.models import DEFAULT_TOP_N
from matinee.operators.arrays import flat, locate_ids
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.nearest import limit_duplicates, find_nearest_items, signature
from matinee.operators.places import (
    find_rank_of_cutoff,
    find_grouped_score_range,
    find_grouped_cutoff,
    find_cutoff_at_rank,
)
from matinee.operators.pruning import pruned_top_n
from matinee.operators.ranking import add_row_numbers, top_per_group
from matinee.operators.staging import Staged, materialize, stage
from matinee.operators.term_index import TermBounds, cosine_scorer
from matinee.operators.tiles import CandidateBlocks, Scorer

# A rating's weight in the user profile is the amount by which it exceeds this threshold.
LIKE_THRESHOLD = 3.5
# Cosine similarity is never negative for these vectors, so this score ranks a movie last.
LOWEST_SCORE = -1.0

# Movies that share a very common vector are salted into groups of at most roughly this size.
_MEMBERS_PER_GROUP = 1_000_000


@dataclass(frozen=True)
class ContentModel:
    """A catalog's ``vocabulary`` and the vectors of its ``movies``, each with a ``signature``."""

    vocabulary: Staged
    movies: Staged

    @classmethod
    def fit(cls, movies: DataFrame, min_df: int | float = 1) -> "ContentModel":
        """Fit the vocabulary on a catalog and vectorize every movie."""
        vocabulary = fit_vocabulary(movies, min_df)
        return cls(vocabulary, stage(vectorize(movies, vocabulary)))

    def profiles(
        self, ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
    ) -> DataFrame:
        """Build a profile vector for each user who rated a catalog movie above the threshold."""
        liked = ratings.where(col("rating") > like_threshold).select(
            *PAIR_KEYS, "rating"
        )
        entries = (
            attach(liked, self.movies, "movie_id")
            .repartition("user_id")
            .select("user_id", "rating", inline(arrays_zip("terms", "weights")))
            .groupBy("user_id", col("terms").alias("term"))
            .agg(
                F.sum((col("rating") - like_threshold) * col("weights")).alias("weight")
            )
        )
        return _collect_unit_vectors(entries, "user_id")

    def cosines(
        self, pairs: DataFrame, profiles: DataFrame, max_rank: int
    ) -> DataFrame:
        """Return the ``cosine`` of each distinct pair in the user's top ``max_rank`` movies."""
        movies = self.movies.frame.select(
            "movie_id", col("terms").alias("tags"), col("weights").alias("tag_weights")
        )
        profile_map = map_from_arrays("terms", "weights")
        user_weights = transform(
            "tags", lambda tag: coalesce(profile_map[tag], lit(0.0))
        )
        cutoff = struct(
            score_sort_key(col("cosine")).alias("units"), col("movie_id").alias("id")
        )
        scored = stage(
            attach(pairs.select(*PAIR_KEYS).distinct(), movies, "movie_id")
            .join(profiles, "user_id")
            .select(
                *PAIR_KEYS,
                "terms",
                "weights",
                dot(user_weights, "tag_weights").alias("cosine"),
            )
            .withColumn("mark", cutoff)
        )
        candidates = CandidateBlocks.of(self._leading(max_rank), "movie_id")
        ranks = find_rank_of_cutoff(candidates, scored, "user_id", cosine_scorer)
        top_pairs = ranks.where(col("depth") <= max_rank).withColumnRenamed(
            "id", "movie_id"
        )
        return scored.frame.join(top_pairs, PAIR_KEYS, "left_semi").select(
            *PAIR_KEYS, "cosine"
        )

    def closest(
        self,
        vectors: DataFrame | Staged,
        key: str,
        n: int = DEFAULT_TOP_N,
        scorer: Scorer = cosine_scorer,
        n_extra: int = 0,
    ) -> DataFrame:
        """Return the ``n`` catalog movies nearest to each vector, with ``rank`` and ``score``.

        Catalog cells whose terms can't reach the top ``n`` are pruned before scoring. Ties go to
        the higher id, and short lists are padded with unrelated movies. A ``scorer`` may penalize
        up to ``n_extra`` movies per distinct genre vector.
        """
        movies = self._leading(n + n_extra)
        return pruned_top_n(movies, "movie_id", vectors, key, scorer, TermBounds(), n)

    def recommend(
        self,
        ratings: DataFrame,
        n: int = DEFAULT_TOP_N,
        exclude_seen: bool = True,
        like_threshold: float = LIKE_THRESHOLD,
    ) -> DataFrame:
        """Return the ``n`` catalog movies nearest to each user's profile; ties go to the higher id.

        Users without a profile get no recommendations. With ``exclude_seen``, rated movies score
        -1, so they only appear as padding in a short list.
        """
        profiles = self.profiles(ratings, like_threshold)
        if not exclude_seen:
            return self.closest(profiles, "user_id", n)
        # Count seen movies per identical vector: a user's list may have to skip that many duplicates.
        seen = (
            attach(ratings.select(*PAIR_KEYS), self.movies, "movie_id")
            .select(*PAIR_KEYS, xxhash64("signature").alias("copy_group"))
            .repartition("user_id")
            .withColumn(
                "copies", count("*").over(Window.partitionBy("user_id", "copy_group"))
            )
            .groupBy("user_id")
            .agg(
                collect_list("movie_id").alias("excluded"),
                F.max("copies").alias("copies"),
            )
        )
        users = stage(profiles.join(seen, "user_id"), most_copies=F.max("copies"))

        def scorer(movie_batch: pa.RecordBatch):
            movie_ids = flat(movie_batch["movie_id"])
            score_cosines = cosine_scorer(movie_batch)

            def score(profile_batch: pa.RecordBatch) -> np.ndarray:
                scores = score_cosines(profile_batch)
                scores[locate_ids(movie_ids, profile_batch["excluded"])] = LOWEST_SCORE
                return scores

            return score

        return self.closest(
            users, "user_id", n, scorer, users.totals["most_copies"] or 0
        )

    def marks(self, profiles: DataFrame, key: str) -> DataFrame:
        """Return the cutoff (``mark``) at rank ``depth`` of each ``key``'s genre ranking.

        Movies with identical vectors are scored once and weighted by their count. Falls back to
        ranking individual movies only when the distinct vectors don't fit in one tile.
        """
        if (groups := self._groups(self.movies.frame)).is_whole:
            return find_grouped_cutoff(groups, profiles, key, cosine_scorer)
        catalog = CandidateBlocks.of(self.movies, "movie_id")
        return find_cutoff_at_rank(catalog, profiles, key, cosine_scorer)

    def extremes(self, profiles: Staged, key: str, movie_ids: DataFrame) -> DataFrame:
        """Return each ``key``'s ``low`` and ``high`` cosine over the given movies.

        The key's ``excluded`` movies are skipped. Movies that are missing from the catalog, or
        rank below the profile's cutoff (``mark``), count as 0.
        """
        groups = self._groups(movie_ids.join(self.movies.frame, "movie_id", "left"))
        return find_grouped_score_range(groups, profiles, key, cosine_scorer)

    def similar_movies(
        self, n: int = DEFAULT_TOP_N, movie_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` most similar movies for every catalog movie, or only for ``movie_ids``.

        A movie's similarity to itself is set to -1, so it ranks last in its own list.
        """
        items = self.movies.frame.drop("tfs")
        keys = ("movie_id", "similar_movie_id")
        return find_nearest_items(
            items, *keys, cosine_scorer, TermBounds(), n, LOWEST_SCORE, movie_ids
        )

    def similar_to(self, new_movies: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the ``n`` most similar catalog movies for movies the model wasn't fitted on."""
        vectors = materialize(vectorize(new_movies, self.vocabulary))
        top_n = self.closest(_deduplicate_vectors(vectors), "signature", n)
        neighbors = top_n.toDF("signature", "rank", "similar_movie_id", "similarity")
        return attach(vectors, neighbors, "signature").select(
            "movie_id", *neighbors.columns[1:]
        )

    def audiences(
        self,
        movie_ids: DataFrame,
        profiles: DataFrame,
        rated_pairs: DataFrame,
        n: int = DEFAULT_TOP_N,
    ) -> DataFrame:
        """Return the ``n`` users whose profiles best match each given catalog movie.

        User-movie pairs in ``rated_pairs`` are excluded. Ties go to the lower user id.
        """
        users = stage(profiles)
        vectors = stage(self.movies.frame.join(movie_ids, "movie_id", "left_semi"))
        matched_pairs = attach(
            rated_pairs.select(*PAIR_KEYS), vectors, "movie_id", "left_semi"
        )
        raters = materialize(matched_pairs.join(users.frame, "user_id", "left_semi"))
        n_candidates = n + (
            raters.groupBy("movie_id").count().agg(F.max("count")).first()[0] or 0
        )
        top_users = CandidateBlocks.of(users, "user_id", spread=True).top(
            _deduplicate_vectors(vectors.frame),
            "signature",
            cosine_scorer,
            n_candidates,
            high_ids_first=False,
        )
        candidates = attach(
            vectors.frame.select("movie_id", "signature"), top_users, "signature"
        )
        order = score_order(col("score"), "user_id", high_ids_first=False)
        ranked = top_per_group(
            candidates.join(raters, PAIR_KEYS, "left_anti"), ["movie_id"], order, n
        )
        return ranked.select("movie_id", "rank", "user_id", "score")

    def _leading(self, n: int) -> DataFrame:
        candidates = limit_duplicates(self.movies.frame, "movie_id", n)
        return candidates.select("movie_id", "terms", "weights")

    def _groups(self, movies: DataFrame) -> CandidateBlocks:
        """Group movies by identical vector, collecting their ids in ``members``."""
        n_buckets = self.movies.n_rows // _MEMBERS_PER_GROUP + 1
        groups = movies.groupBy("signature", hash_bucket(n_buckets, "movie_id")).agg(
            *(F.min(name).alias(name) for name in ("movie_id", "terms", "weights")),
            collect_list("movie_id").alias("members"),
        )
        return CandidateBlocks.of(groups.select(groups.columns[2:]), "movie_id")


def fit_vocabulary(movies: DataFrame, min_df: int | float = 1) -> Staged:
    """Return each genre ``term`` with its document frequency ``n_movies`` and smoothed ``idf``.

    ``min_df`` is the minimum document frequency: a movie count if it is an integer, or a fraction
    of the catalog if it is a float.
    """
    n_movies = movies.count()
    min_count = min_df * n_movies if isinstance(min_df, float) else min_df
    vocabulary = stage(
        movies.select(
            explode(array_distinct(tokenize_genres(col("genres")))).alias("term")
        )
        .groupBy("term")
        .agg(count("*").alias("n_movies"))
        .where(col("n_movies") >= min_count)
        .withColumn("idf", 1 + ln((1 + n_movies) / (1 + col("n_movies"))))
    )
    if n_movies and not vocabulary.n_rows:
        raise ValueError(
            f"No genre term is left with min_df={min_df}; choose a lower minimum."
        )
    return vocabulary


def index_terms(vocabulary: Staged) -> DataFrame:
    """Add ``term_idx`` to a vocabulary: a zero-based index of the terms in code point order."""
    indexed = add_row_numbers(vocabulary.frame, ["term"], "term_idx")
    return indexed.select("term", col("term_idx").cast("int"), "n_movies", "idf")


def vectorize(movies: DataFrame, vocabulary: Staged) -> DataFrame:
    """Compute the movies' TF-IDF vectors, with term frequencies in ``tfs`` and a ``signature``.

    Out-of-vocabulary terms are dropped, which can leave a vector empty.
    """
    term_counts = (
        movies.select("movie_id", explode(tokenize_genres(col("genres"))).alias("term"))
        .groupBy("movie_id", "term")
        .agg(count("*").cast("int").alias("tf"))
    )
    entries = attach(term_counts, vocabulary, "term", "left").select(
        "movie_id", "term", (col("tf") * col("idf")).alias("weight"), "tf"
    )
    return _collect_unit_vectors(entries, "movie_id").withColumn(
        "signature", signature(["terms", "tfs"])
    )


def explode_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Explode vectors into rows of ``key``, ``term`` and ``weight``."""
    entries = vectors.select(key, inline(arrays_zip("terms", "weights")))
    return entries.toDF(key, "term", "weight")


def _collect_unit_vectors(entries: DataFrame, key: str) -> DataFrame:
    """Collect each non-key column into a plural-named array, and L2-normalize ``weights``."""
    fields = [column for column in entries.columns if column != key]
    entry = when(col("weight").isNotNull(), struct(*fields))
    return (
        entries.groupBy(key)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(key, *(col(f"entries.{field}").alias(f"{field}s") for field in fields))
        .withColumn("weights", scaled("weights", try_divide(lit(1.0), norm("weights"))))
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return limit_duplicates(vectors, "movie_id", 1).select(
        "signature", "terms", "weights"
    )
