"""Input tables and the preprocessing stages shared by most jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matinee.concurrency import locked_cached_property
from matinee.models import Predictor
from matinee.operators import cleaning
from matinee.operators.cleaning import MIN_RATINGS, PAIR_KEYS
from matinee.operators.joins import attach
from matinee.operators.matrix import RatingMatrix
from matinee.operators.splitting import SEED, TEST_SHARE, split_by_user
from matinee.operators.staging import materialize
from matinee.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """The tables under ``data_dir``. Preprocessing stages are computed lazily and cached."""

    spark: SparkSession
    data_dir: str
    min_user_ratings: int = MIN_RATINGS
    min_movie_ratings: int = MIN_RATINGS

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    @locked_cached_property
    def ratings(self) -> DataFrame:
        """The raw ratings log. Reading it fails if a required column is missing."""
        return self.table("ratings")

    @locked_cached_property
    def movies(self) -> DataFrame:
        """The movie catalog."""
        return self.table("movies")

    @property
    def quarantine(self) -> DataFrame:
        """The invalid ratings, each with its rejection reason."""
        return cleaning.get_invalid_ratings(self.ratings)

    @locked_cached_property
    def first_ratings(self) -> DataFrame:
        """Valid ratings, deduplicated to the first per user and movie."""
        return materialize(cleaning.first_ratings(self.ratings), columnar=True)

    @locked_cached_property
    def counted(self) -> DataFrame:
        """The prepared ratings with the ``user_count`` and ``movie_count`` used to filter them."""
        min_counts = self.min_user_ratings, self.min_movie_ratings
        return cleaning.drop_sparse(self.first_ratings, *min_counts)

    @property
    def prepared(self) -> DataFrame:
        """Deduplicated ratings for users and movies that meet the minimum rating counts."""
        return self.counted.select(*PAIR_KEYS, "rating")

    @locked_cached_property
    def matrix(self) -> RatingMatrix:
        """The user-item matrix of all prepared ratings."""
        return RatingMatrix(self.prepared)

    def split(self, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
        """Return the prepared ratings with an ``is_test`` flag marking the train/test split."""
        return split_by_user(self.prepared, test_share, seed)

    def table_counts(self) -> dict[str, int]:
        """Return the row counts of the three main tables, including invalid rows."""
        tables = {
            "ratings": self.ratings,
            "movies": self.movies,
            "viewers": self.table("viewers"),
        }
        return {f"{name}_loaded": df.count() for name, df in tables.items()}

    @property
    def requested_pairs(self) -> DataFrame:
        """The distinct prediction requests: ``pair_id``, ``user_id`` and ``movie_id``."""
        return self.table("pair_requests").select("pair_id", *PAIR_KEYS).distinct()

    def answer_pairs(self, model: Predictor) -> DataFrame:
        """Score the requested pairs; ``predicted`` is null for ids unknown to the model."""
        predictions = model.predict(self.table("pair_requests"))
        scored_pairs = attach(self.requested_pairs, predictions, PAIR_KEYS, "left")
        return scored_pairs.select("pair_id", *PAIR_KEYS, "predicted")


def stack(label_col: str, parts: Iterable[tuple[object, DataFrame]]) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column that identifies the source."""
    labeled_dfs = (df.select(lit(label).alias(label_col), "*") for label, df in parts)
    return reduce(lambda acc, df: acc.unionByName(df), labeled_dfs)


def round_metrics(df: DataFrame, digits: int = 4) -> DataFrame:
    """Round all double columns of a metrics DataFrame for reporting."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: F.round(name, digits) for name in double_cols})
