"""Brute-force reference implementations of the models, computed on a single dense matrix."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd

from matinee.plans.dataset_sql import PREPARED_RATINGS_CTE, SPLIT_CTE
from tests.comparing import run_sql


def rank_top_n(
    ids: Sequence, scores: Sequence, n: int, high_ids_first: bool
) -> list[tuple]:
    """Return the top ``n`` as (rank, id, score) tuples, ignoring NaN scores."""
    ids, scores = (
        np.asarray(ids)[~np.isnan(scores)],
        np.asarray(scores)[~np.isnan(scores)],
    )
    top_indices = np.lexsort((-ids if high_ids_first else ids, -scores.round(9)))[:n]
    return [
        (rank, int(ids[i]), float(scores[i]))
        for rank, i in enumerate(top_indices, start=1)
    ]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


class ReferenceCatalog:
    """Titles and TF-IDF genre vectors of the movies returned by a SQL query."""

    def __init__(self, data_dir: str, sql: str = "FROM movies"):
        self.rows = {row["movie_id"]: row for row in run_sql(data_dir, sql).to_pylist()}
        texts = pd.Series([row["genres"] for row in self.rows.values()]).fillna(
            "Unknown"
        )
        counts = pd.DataFrame(
            [Counter(text.lower().split("|")) for text in texts]
        ).fillna(0)
        idf = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum()))
        self.vectors = pd.DataFrame(
            normalize_rows((counts * idf).to_numpy()), list(self.rows)
        )

    def title(self, movie: int) -> str | None:
        return self.rows[movie]["title"] if movie in self.rows else f"Movie {movie}"

    def genres(self, movie: int) -> str | None:
        return self.rows[movie]["genres"] if movie in self.rows else "Unknown"


class Dense:
    """A dense rating matrix with NaN for unrated cells. Rows flagged ``is_test`` are held out."""

    def __init__(self, rows: pd.DataFrame):
        is_test = rows["is_test"] if "is_test" in rows else pd.Series(False, rows.index)
        self.test = rows[is_test]
        train = rows.assign(rating=rows["rating"].mask(is_test))
        table = train.pivot(index="user_id", columns="movie_id", values="rating")
        self.users = table.index
        self.movies = table.columns
        self.ratings = table.to_numpy()
        self.seen = ~np.isnan(self.ratings)
        self.means = table.mean(axis=1).to_numpy()[:, None]
        self.centered = np.nan_to_num(self.ratings - self.means)
        self.centered[np.abs(self.centered) < 1e-9] = 0.0

    @classmethod
    def prepared(cls, data_dir: str) -> "Dense":
        return cls(
            run_sql(data_dir, f"WITH {PREPARED_RATINGS_CTE} FROM prepared").to_pandas()
        )

    @classmethod
    def split(cls, data_dir: str) -> "Dense":
        return cls(run_sql(data_dir, f"WITH {SPLIT_CTE} FROM split").to_pandas())

    def item_cf(self, k: int = 20, variant: str = "default") -> np.ndarray:
        raw = np.nan_to_num(self.ratings)
        features = raw if variant == "raw" else self.centered
        values = self.centered if variant == "residual" else raw
        averages = _neighbor_means(features.T, values.T, self.seen.T, k).T
        return self._estimate(averages, centered=variant != "raw")

    def user_cf(self, k: int = 20, centered: bool = True) -> np.ndarray:
        values = self.centered if centered else np.nan_to_num(self.ratings)
        return self._estimate(_neighbor_means(values, values, self.seen, k), centered)

    def svd(self, n_factors: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Return the singular values and the movie factors."""
        rank = min(n_factors, min(self.ratings.shape) - 1)
        _, values, vectors = np.linalg.svd(self.centered, full_matrices=False)
        return values[:rank], vectors[:rank].T

    def factor_scores(self, n_factors: int = 50) -> np.ndarray:
        _, factors = self.svd(n_factors)
        means = np.nan_to_num(self.means, nan=np.nanmean(self.ratings))
        return np.clip(means + self.centered @ factors @ factors.T, 1, 5)

    def taste_cosines(self, catalog: ReferenceCatalog) -> np.ndarray:
        """Return the cosine similarity between each user profile and each catalog movie."""
        vectors = catalog.vectors.reindex(self.movies, fill_value=0.0).to_numpy()
        weights = np.maximum(np.nan_to_num(self.ratings) - 3.5, 0)
        return normalize_rows(weights @ vectors) @ catalog.vectors.to_numpy().T

    def lists(
        self,
        scores: np.ndarray,
        n: int = 10,
        high_ids_first: bool = False,
        exclude_seen: bool = True,
    ) -> list[tuple]:
        """Return each user's top ``n`` recommendations as (user, rank, movie, score) tuples."""
        scores = np.where(self.seen & exclude_seen, np.nan, scores)
        return [
            (user, *entry)
            for user, row in zip(self.users, scores)
            for entry in rank_top_n(self.movies, row, n, high_ids_first)
        ]

    def at(
        self, scores: np.ndarray, user: int | None, movie: int | None
    ) -> float | None:
        if (
            user is None
            or movie is None
            or user not in self.users
            or movie not in self.movies
        ):
            return None
        return float(scores[self.users.get_loc(user), self.movies.get_loc(movie)])

    def errors(self, scores: np.ndarray, test: pd.DataFrame | None = None) -> tuple:
        """Return the RMSE, MAE and number of test rows."""
        test = self.test if test is None else test
        cells = self.users.get_indexer(test["user_id"]), self.movies.get_indexer(
            test["movie_id"]
        )
        errors = scores[cells] - test["rating"].to_numpy()
        return (
            float(np.sqrt(np.mean(errors**2))),
            float(np.mean(np.abs(errors))),
            len(test),
        )

    def quality(
        self, recommendations: Iterable[tuple], users: Iterable[int] | None = None
    ) -> tuple:
        """Return the means of the five ranking metrics at k=10 and the evaluated user count."""
        relevant = self.test[self.test["rating"] >= 4]
        relevant = (
            relevant if users is None else relevant[relevant["user_id"].isin(users)]
        )
        recs_by_user = {}
        for user, rank, movie, _ in recommendations:
            recs_by_user.setdefault(user, {})[rank] = movie
        user_metrics = [
            ranking_metrics(recs_by_user.get(user, {}), set(movies), 10)
            for user, movies in relevant.groupby("user_id")["movie_id"]
        ]
        return (*np.mean(user_metrics, axis=0).tolist(), len(user_metrics))

    def _estimate(self, averages: np.ndarray, centered: bool) -> np.ndarray:
        means = np.nan_to_num(self.means)
        estimates = np.clip(averages + (means if centered else 0), 1, 5)
        return np.where(np.isnan(averages), means if centered else 3.0, estimates)


class ReferenceHybrid:
    """Reference hybrid recommender built from a dense rating matrix and a catalog."""

    def __init__(
        self, dense: Dense, catalog: ReferenceCatalog, n_factors: int = 50, k: int = 20
    ):
        self.dense, self.catalog = dense, catalog
        self.cf = dense.item_cf(k)
        self.mf = dense.factor_scores(n_factors)
        self._cosines = dense.taste_cosines(catalog)

    def content_scores(self, row: int, depth: int) -> np.ndarray:
        """Return a user's similarity to each matrix movie, 0 outside the catalog top ``depth``."""
        top = rank_top_n(
            self.catalog.vectors.index, self._cosines[row], depth, high_ids_first=True
        )
        scores = {movie: score for _, movie, score in top}
        return np.array([scores.get(movie, 0.0) for movie in self.dense.movies])

    def scaled(self, row: int, exclude_seen: bool = True) -> np.ndarray:
        """Return a user's min-max scaled CF, MF and content scores, with NaN for non-candidates."""
        is_candidate = ~(self.dense.seen[row] & exclude_seen)
        content = self.content_scores(row, is_candidate.sum() + 50)
        scaled = np.full((3, len(is_candidate)), np.nan)
        for model, scores in enumerate([self.cf[row], self.mf[row], content]):
            if is_candidate.any():
                low = scores[is_candidate].min()
                spread = np.ptp(scores[is_candidate])
                normalized = (
                    0.5 if spread < 1e-9 else (scores[is_candidate] - low) / spread
                )
                scaled[model, is_candidate] = normalized
        return scaled

    def blends(
        self, weights: Sequence = (0.3, 0.5, 0.2), exclude_seen: bool = True
    ) -> np.ndarray:
        rows = [self.scaled(row, exclude_seen) for row in range(len(self.dense.users))]
        return np.asarray(weights) / sum(weights) @ np.array(rows)


def ranking_metrics(
    movie_by_rank: Mapping[int, int], relevant: set[int], k: int
) -> tuple:
    """Return precision, recall, F1, NDCG and average precision at ``k`` for one ranked list."""
    hits = [rank for rank in range(1, k + 1) if movie_by_rank.get(rank) in relevant]
    if not hits:
        return (0.0,) * 5
    precision = len(hits) / k
    recall = len(hits) / len(relevant)
    ideal = range(1, min(len(relevant), k) + 1)
    dcg, ideal_dcg = (
        sum(1 / math.log2(rank + 1) for rank in ranks) for ranks in (hits, ideal)
    )
    precision_sum = sum(n_hits / rank for n_hits, rank in enumerate(hits, start=1))
    f1 = 2 / (1 / precision + 1 / recall)
    return precision, recall, f1, dcg / ideal_dcg, precision_sum / len(ideal)


def _neighbor_means(
    features: np.ndarray, values: np.ndarray, seen: np.ndarray, k: int
) -> np.ndarray:
    """Return each cell's similarity-weighted mean over the ``k`` nearest rows rated in its column."""
    cosines = normalize_rows(features) @ normalize_rows(features).T
    np.fill_diagonal(cosines, 0.0)
    averages = np.empty(values.shape)
    for column in range(values.shape[1]):
        rated = np.flatnonzero(seen[:, column])
        nearest = rated[
            np.argsort(np.abs(cosines[:, rated]).round(9), kind="stable")[:, -k:]
        ]
        weights = np.take_along_axis(cosines, nearest, axis=1)
        total_weight = np.abs(weights).sum(axis=1)
        weighted_sum = (weights * values[nearest, column]).sum(axis=1)
        averages[:, column] = weighted_sum / np.where(
            total_weight < 1e-9, np.nan, total_weight
        )
    return averages
