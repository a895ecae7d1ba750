"""Tests that each alternating least squares iteration makes a single pass over the ratings."""

import tracemalloc

import numpy as np
import pytest

from matinee.models import als
from tests.comparing import to_sorted_rows


@pytest.mark.parametrize("confidence", [None, 10.0], ids=["ratings", "activity"])
def test_solves_user_factors_without_joining_on_user_id(spark, monkeypatch, confidence):
    join_calls, original_attach = [], als.attach

    def attach_spy(facts, lookup, on):
        join_calls.append((on, to_sorted_rows(lookup.frame)))
        return original_attach(facts, lookup, on)

    monkeypatch.setattr(als, "attach", attach_spy)
    monkeypatch.setattr(als, "_CHUNK_CELLS", 5)
    ratings_by_user = {
        user: [1.0 + user * movie % 5 for movie in range(1 + user % 9)]
        for user in range(40)
    }
    rows = [
        (user, *entry)
        for user in ratings_by_user
        for entry in enumerate(ratings_by_user[user])
    ]
    ratings_df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, value double"
    )
    user_factors_df, _ = als.AlsConfig(3, 0.2, 2, confidence).factorize(ratings_df)
    assert [join_key for join_key, _ in join_calls] == ["movie_id"] * 2
    movie_factors = np.array([factors for _, factors in sorted(join_calls[-1][1])])
    user_factors = dict(to_sorted_rows(user_factors_df))
    assert user_factors_df.count() == len(ratings_by_user)
    for user, ratings in ratings_by_user.items():
        rated_factors = movie_factors[: len(ratings)]
        lhs = rated_factors.T @ rated_factors
        rhs = ratings @ rated_factors
        if confidence:
            lhs = movie_factors.T @ movie_factors + confidence * lhs
            rhs = (1 + confidence) * rhs
        assert (lhs + 0.2 * len(ratings) * np.eye(3)) @ user_factors[
            user
        ] == pytest.approx(rhs)


def test_builds_normal_equations_without_materializing_outer_products():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 200, 500)
    keys = np.repeat(np.arange(500), counts)
    entries = rng.normal(size=(len(keys), 9))
    tracemalloc.start()
    try:
        ids, sums, lengths = als._build_normal_equations(
            keys, entries[:, :8], entries[:, 8]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * entries.nbytes
    assert ids.tolist() == list(range(500)) and lengths.tolist() == counts.tolist()
    expected = [
        (group[:, :8].T @ group).ravel()
        for group in np.split(entries, np.cumsum(counts)[:-1])
    ]
    assert np.allclose(sums, expected, rtol=0, atol=1e-11)
