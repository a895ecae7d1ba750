"""Recommender models. Each is fitted on a ``RatingMatrix`` or a catalog and stored as tables."""

from typing import Protocol

from pyspark.sql import DataFrame

DEFAULT_TOP_N = 10
N_NEIGHBORS = 20
N_FACTORS = 50


class Predictor(Protocol):
    """A model that predicts ratings."""

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return ``user_id``, ``movie_id`` and ``predicted`` for each distinct, known pair."""


class Recommender(Protocol):
    """A model that generates ranked recommendations from users' rating histories."""

    def recommend(
        self, histories: DataFrame, n: int, exclude_seen: bool = True
    ) -> DataFrame:
        """Return ``user_id``, ``rank``, ``movie_id`` and ``score`` for each user's top ``n``."""
