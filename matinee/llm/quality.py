"""Quality filtering by weak supervision.

Each labeling rule votes good or bad, or abstains. Expectation-maximization (EM) estimates each
rule's accuracy on good and bad texts from the rules' agreement alone. Texts are then filtered by
their posterior probability of being good, so no single unreliable rule can reject a text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    exp,
    expr,
    lit,
    when,
)

from matinee.llm.text_measures import TEXT_METRICS, compute_text_metrics
from matinee.operators.staging import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one row per distinct vote combination, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior pseudo-counts for rule accuracy: eight correct votes out of ten.
_PRIOR_RIGHT, _PRIOR_WRONG = 8.0, 2.0


@dataclass(frozen=True)
class LabelingRule:
    """Votes by comparing a SQL expression over the metrics with ``good`` and ``bad`` thresholds.

    It abstains between the thresholds and on null values. Either threshold may be the higher one.
    """

    name: str
    expression: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        scaled_value = (expr(self.expression) - self.good) / (self.bad - self.good)
        return (
            when(scaled_value <= 0, GOOD)
            .when(scaled_value >= 1, BAD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    LabelingRule(
        "plain_words", "try_divide(n_plain_words, n_words)", good=0.88, bad=0.75
    ),
    LabelingRule(
        "function_words", "try_divide(n_small_words, n_words)", good=0.22, bad=0.15
    ),
    LabelingRule(
        "capitals", "try_divide(n_capital_words, n_words)", good=0.05, bad=0.25
    ),
    LabelingRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 5.5)", good=1.5, bad=2.5
    ),
    LabelingRule(
        "sentences", "try_divide(n_sentence_lines, n_lines)", good=0.8, bad=0.5
    ),
    LabelingRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines - 1)", good=0.1, bad=0.4
    ),
    LabelingRule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", good=0.08, bad=0.2
    ),
    LabelingRule(
        "dominant_word", "try_divide(n_top_word - 1, n_words)", good=0.12, bad=0.2
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes_df: DataFrame, n_rules: int, tolerance: float = 1e-8
    ) -> "LabelModel":
        """Fit on the ``votes`` column. Duplicate texts count once, as they add no evidence."""
        if not 0 < n_rules <= MAX_RULES:
            raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
        table = (
            votes_df.groupBy("votes")
            .agg(count_distinct("text_key").alias("n"))
            .toArrow()
        )
        votes = (
            table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
        )
        order = np.lexsort(votes.T)
        votes = votes[order]
        counts = table["n"].to_numpy()[order]
        # Initialize EM conservatively: every BAD vote lowers the probability of being good.
        p_good = 0.9 * 0.3 ** (votes == BAD).sum(axis=1)
        while True:
            model = cls._most_likely(votes, counts * p_good, counts * (1 - p_good))
            prev_p_good = p_good
            p_good = model._posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) <= tolerance:
                return model

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a text with these votes is good."""
        prior, good_weights, bad_weights = self._log_odds()
        evidence = (
            when(votes[i] == GOOD, good).when(votes[i] == BAD, bad).otherwise(0.0)
            for i, (good, bad) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> "LabelModel":
        """Estimate the model from expected good and bad counts per vote combination (M-step)."""

        def estimate_accuracy(counts: np.ndarray, label: int) -> np.ndarray:
            n_correct = counts @ (votes == label)
            n_votes = counts @ (votes != ABSTAIN)
            return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)

        prior = (n_good.sum() + 1) / (n_good.sum() + n_bad.sum() + 2)
        return cls(
            float(prior), estimate_accuracy(n_good, GOOD), estimate_accuracy(n_bad, BAD)
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and each rule's log-likelihood ratios for GOOD and BAD."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        prior, w_good, w_bad = self._log_odds()
        return 1 / (
            1 + np.exp(-(prior + (votes == GOOD) @ w_good + (votes == BAD) @ w_bad))
        )


def apply_labeling_rules(
    docs: DataFrame, rules: Sequence[LabelingRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each text's metrics and a ``votes`` array in rule order."""
    return compute_text_metrics(docs).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    min_quality: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept``, ``quality`` and ``objections``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    Any other text is kept if its posterior ``quality`` is at least ``min_quality``. ``objections``
    lists the rules that voted ``BAD``. Scoring ignores ids, so identical texts get identical
    results, even in rows with null or duplicate ids.
    """
    votes_df = materialize(apply_labeling_rules(docs, rules))
    votes, n_words = col("votes"), col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | too_repetitive
    failed_rules = (when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
    return votes_df.withColumn(
        "quality", LabelModel.fit(votes_df, len(rules)).quality(votes)
    ).select(
        "doc_id",
        *TEXT_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= min_quality)).alias("kept"),
        "quality",
        array_compact(array(*failed_rules)).alias("objections"),
    )
