"""Model training and evaluation on a train/test split."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from matinee.concurrency import locked_cached_property, run_concurrently
from matinee.functions.metrics import error_metrics
from matinee.models import N_FACTORS, N_NEIGHBORS, Predictor, Recommender
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.hybrid import Hybrid
from matinee.models.item_neighbors import ItemNeighbors
from matinee.operators import evaluation
from matinee.operators.cleaning import PAIR_KEYS
from matinee.operators.evaluation import DEFAULT_CUTOFF, RELEVANCE_THRESHOLD
from matinee.operators.matrix import RatingMatrix
from matinee.operators.splitting import SEED, TEST_SHARE, sample_users
from matinee.operators.staging import materialize
from matinee.plans.dataset import Dataset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """A train/test split with lazily fitted models. The hybrid model reuses the other three.

    ``fit_seconds`` records the training time of each model as it is fitted.
    """

    data: Dataset
    n_factors: int = N_FACTORS
    n_neighbors: int = N_NEIGHBORS
    test_share: float = TEST_SHARE
    k: int = DEFAULT_CUTOFF
    seed: int = SEED
    relevant_from: float = RELEVANCE_THRESHOLD
    fit_seconds: dict[str, float] = field(default_factory=dict, init=False)

    @locked_cached_property
    def matrix(self) -> RatingMatrix:
        """The training rating matrix, whose dimensions also cover the test set."""
        return RatingMatrix(self.data.split(self.test_share, self.seed))

    @property
    def train(self) -> DataFrame:
        """The training ratings."""
        return self.matrix.cells.select(*PAIR_KEYS, "rating")

    @property
    def test(self) -> DataFrame:
        """The held-out test ratings."""
        return self.matrix.held_out

    @property
    def relevant(self) -> DataFrame:
        """The relevant test pairs, used as ground truth for ranking metrics."""
        return evaluation.get_relevant_pairs(self.test, self.relevant_from)

    @locked_cached_property
    def tested_histories(self) -> DataFrame:
        """The training histories of users with at least one relevant test pair."""
        return materialize(self.matrix.histories_of(self.relevant))

    @locked_cached_property
    def sample_user(self) -> DataFrame:
        """A deterministically sampled user with a relevant training rating, for example output."""
        candidates = evaluation.get_relevant_pairs(
            self.train, self.relevant_from
        ).select("user_id")
        return materialize(sample_users(candidates.distinct(), 1, self.seed))

    @locked_cached_property
    def item_neighbors(self) -> ItemNeighbors:
        """The item-based collaborative filtering model."""
        return self._timed("cf", ItemNeighbors.fit, self.matrix, self.n_neighbors)

    @locked_cached_property
    def factors(self) -> FactorModel:
        """The matrix factorization model."""
        return self._timed("mf", FactorModel.fit, self.matrix, self.n_factors)

    @locked_cached_property
    def content(self) -> ContentModel:
        """The content-based model."""
        return self._timed("cb", ContentModel.fit, self.data.movies)

    @locked_cached_property
    def hybrid(self) -> Hybrid:
        """The hybrid of the item-based, matrix factorization and content-based models."""
        train = self.train

        def fit_hybrid() -> Hybrid:
            neighbor_model, factor_model, user_profiles = run_concurrently(
                self.data.spark,
                lambda: self.item_neighbors,
                lambda: self.factors,
                lambda: materialize(self.content.profiles(train)),
            )
            return Hybrid(neighbor_model, factor_model, self.content, user_profiles)

        return self._timed("hybrid", fit_hybrid)

    def rating_error(
        self, model: Predictor, sample: DataFrame | None = None
    ) -> DataFrame:
        """Return one row of ``rmse``, ``mae`` and ``n_evaluated`` for the test set or a sample."""
        ratings = self.test if sample is None else sample
        return ratings.join(model.predict(ratings), PAIR_KEYS).agg(*error_metrics())

    def ranking_quality(
        self, model: Recommender, sample: DataFrame | None = None
    ) -> DataFrame:
        """Return one row of ranking metrics, averaged over all test users or a sample of them."""
        if sample is None:
            relevant = self.relevant
            histories = self.tested_histories
        else:
            relevant = self.relevant.join(sample, "user_id", "left_semi")
            histories = self.matrix.histories_of(relevant)
        return evaluation.ranking_quality(
            model.recommend(histories, self.k), relevant, self.k
        )

    def _timed(self, name: str, fit_fn: Callable, *args):
        start_time = time.monotonic()
        model = fit_fn(*args)
        self.fit_seconds[name] = round(time.monotonic() - start_time, 3)
        logger.info("Fitted %s in %.1f s", name, self.fit_seconds[name])
        return model
