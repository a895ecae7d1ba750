"""Language identification using averaged hashed subword embeddings and a softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample; inference uses every word
of every text. A text is rejected if no language has a high enough probability (calibrated on a
held-out part of the sample), or if its fraction of unseen subwords is unusually high for its length
(calibrated by leave-one-out over the training texts).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from matinee.llm.batches import filter_texts, map_texts
from matinee.llm.calibration import fit_temperature, softmax
from matinee.llm.documents import select_texts
from matinee.llm.words import TokenizedTexts
from matinee.llm.workers import BroadcastModel
from matinee.operators.joins import attach
from matinee.operators.staging import stage

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_SLAB, _WORDS_AT_ONCE = 1 << 15, 1 << 12
_LONGEST_SPAN, _SPANS_PER_TEXT = 48, 8
_CALIBRATION_EVERY, _LIMIT_TEXTS = 5, 200
_BATCH_SIZE = 32
_LENGTH_GROUPS, _SPANS_PER_GROUP = 8, 100
# Extra fraction of unseen subwords allowed for names, quotations and code in a clean text.
_FOREIGN_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling settings and hyperparameters for training a ``LanguageModel``.

    The sample has at most ``max_rows`` rows, balanced across languages, with at most
    ``excerpt_chars`` characters from a random offset in each. Together they bound training memory.
    """

    max_rows: int = 4000
    excerpt_chars: int = 2000
    hash_bits: int = 18
    dimensions: int = 16
    steps: int = 2000
    learning_rate: float = 8.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: an embedding and seen-in-training flag per bucket, and an output layer.

    For each language, ``min_familiarity`` holds lengths in subwords and the threshold at each.
    """

    languages: list[str]
    embeddings: np.ndarray
    is_known: np.ndarray
    weights: np.ndarray
    min_familiarity: Sequence[tuple[list[float], list[float]]] = ()

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        config: LanguageTrainingConfig = LanguageTrainingConfig(),
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters."""
        texts, labels = _sample_training_data(labelled_docs, config)
        languages, classes = np.unique(np.array(labels, str), return_inverse=True)
        rng = np.random.default_rng(config.seed)
        spans, span_text_ids = _sample_random_spans(texts, rng)
        # The sample is sorted by language, so even the rarest keeps its first texts for training.
        rank = np.arange(len(texts)) - np.searchsorted(classes, classes)
        held_out = (rank % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1)[span_text_ids]
        model = cls(
            languages.tolist(),
            np.zeros((1 << config.hash_bits, config.dimensions), np.float32),
            np.zeros(1 << config.hash_bits, bool),
            rng.normal(0, 1, (config.dimensions, len(languages))).astype(np.float32),
        )
        if not texts:
            return model
        train_text_ids = span_text_ids[~held_out]
        span_bounds = model._descend(
            spans.filter(~held_out), classes[train_text_ids], config, rng
        )
        first_text, last_text = train_text_ids.take(span_bounds, mode="clip")
        unique_source_ids = np.where(first_text == last_text, first_text, -1)
        samples = pa.concat_arrays([spans, pa.array(texts, pa.string())])
        source_ids = np.append(span_text_ids, np.arange(len(texts)))
        thresholds = []
        for language in range(len(languages)):
            selected = ((classes == language) & (rank < _LIMIT_TEXTS))[source_ids]
            thresholds.append(
                model._limits(
                    samples.filter(selected), source_ids[selected], unique_source_ids
                )
            )
        calibrated = model._calibrated(
            spans.filter(held_out), classes[span_text_ids[held_out]]
        )
        return replace(calibrated, min_familiarity=thresholds)

    def identify(self, docs: DataFrame, min_score: float = 0.6) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``familiarity`` and ``rejected`` per row.

        ``score`` is the predicted language's probability, and ``familiarity`` is the fraction of
        the text's subwords seen in training. A text is rejected if its score is too low, or if its
        familiarity is too low for its language and length. It still gets its most likely language,
        with ties broken alphabetically. Null texts, texts without letters, and all texts under a
        model fitted on no data are rejected as ``und`` with score 0. Predictions depend only on the
        text, not on the id or label.
        """
        schema = "lang_pred string, score double, familiarity double, rejected boolean"
        broadcast_model = BroadcastModel(docs.sparkSession, self)
        return map_texts(
            docs, lambda texts: broadcast_model.value.judge(texts, min_score), schema
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.6) -> DataFrame:
        """Return the rows that ``identify`` doesn't reject, with all columns and no shuffle."""
        broadcast_model = BroadcastModel(docs.sparkSession, self)
        return filter_texts(
            docs,
            lambda texts: ~broadcast_model.value.judge(texts, min_score)["rejected"],
        )

    def judge(self, texts: pa.Array, min_score: float) -> dict:
        """Compute the prediction columns of ``identify`` for a batch of texts."""
        logits, familiarity, lengths = self._read(texts)
        has_letters = lengths > 0
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = softmax(logits[has_letters])
            predictions[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letters] = probs.max(axis=1)
        below_threshold = scores < min_score
        for language, thresholds in zip(self.languages, self.min_familiarity):
            below_threshold |= (predictions == language) & (
                familiarity < np.interp(lengths, *thresholds)
            )
        return {
            "lang_pred": predictions,
            "score": scores,
            "familiarity": familiarity,
            "rejected": below_threshold | (scores == 0),
        }

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning each text's logits, familiarity and subword count.

        Subwords are summed once per distinct word, however often the word occurs in the batch.
        """
        words = TokenizedTexts(texts)
        vocab = words.distinct
        word_features = np.empty((len(vocab), self.embeddings.shape[1] + 2))
        for start in range(0, len(vocab), _WORDS_AT_ONCE):
            buckets, segment_ids = self._subwords(vocab[start : start + _WORDS_AT_ONCE])
            chunk = word_features[start : start + _WORDS_AT_ONCE]
            chunk[:, :-2] = _sum_pool(self.embeddings, buckets, segment_ids, len(chunk))
            chunk[:, -2] = np.bincount(segment_ids, self.is_known[buckets], len(chunk))
            chunk[:, -1] = np.bincount(segment_ids, minlength=len(chunk))
        sums = _sum_pool(word_features, words.codes, words.rows, len(texts))
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :-2] @ self.weights, means[:, -2], sums[:, -1]

    def _subwords(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each subword's hash bucket and the index of its source string.

        Subwords are character n-grams (n <= 4) of a lowercased run of letters and its boundaries.
        """
        lowered = pc.utf8_lower(strings)
        padded = f" {'  '.join(lowered.to_numpy(zero_copy_only=False))}{' ' * _MAX_SUBWORD_LENGTH}"
        characters = np.frombuffer(padded.encode("utf-32-le"), "<U1")
        is_letter = np.strings.isalpha(characters)
        code_points = characters.view(np.uint32) * is_letter
        segment_ids = np.repeat(
            np.arange(len(strings)), pc.utf8_length(lowered).to_numpy() + 2
        )
        n = len(segment_ids)
        hashes = np.ones(n, np.uint32)
        within_word = np.ones(n, bool)
        buckets = np.empty((n, _MAX_SUBWORD_LENGTH), np.uint32)
        is_subword = np.empty((n, _MAX_SUBWORD_LENGTH), bool)
        for offset in range(_MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[offset : offset + n]
            ) * np.uint32(0x9E3779B1)
            buckets[:, offset] = hashes // ((1 << 32) // len(self.embeddings))
            if offset < 2:
                is_subword[:, offset] = is_letter[:n] | is_letter[offset : offset + n]
            else:
                within_word &= is_letter[offset - 1 : offset - 1 + n]
                is_subword[:, offset] = within_word
        indices = np.flatnonzero(is_subword)
        return buckets.ravel()[indices], segment_ids[indices // _MAX_SUBWORD_LENGTH]

    def _descend(
        self,
        spans: pa.Array,
        classes: np.ndarray,
        config: LanguageTrainingConfig,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero.

        Returns the lowest and highest index of the spans in which each bucket was seen.
        """
        span_bounds = np.tile([[len(spans)], [-1]], len(self.embeddings))
        for step in range(config.steps):
            batch = rng.integers(len(spans), size=_BATCH_SIZE)
            buckets, segment_ids = self._subwords(spans.take(batch))
            active_buckets, columns = np.unique(buckets, return_inverse=True)
            counts = np.bincount(
                segment_ids * len(active_buckets) + columns,
                minlength=_BATCH_SIZE * len(active_buckets),
            )
            counts = counts.reshape(_BATCH_SIZE, len(active_buckets)).astype(np.float32)
            frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            hidden = frequencies @ self.embeddings[active_buckets]
            logit_grads = softmax(hidden @ self.weights)
            logit_grads[np.arange(_BATCH_SIZE), classes[batch]] -= 1
            logit_grads *= (
                config.learning_rate * (1 - step / config.steps) / _BATCH_SIZE
            )
            self.embeddings[active_buckets] -= frequencies.T @ (
                logit_grads @ self.weights.T
            )
            self.weights[:] -= hidden.T @ logit_grads / _BATCH_SIZE
            self.is_known[active_buckets] = True
            np.minimum.at(span_bounds[0], buckets, batch[segment_ids])
            np.maximum.at(span_bounds[1], buckets, batch[segment_ids])
        return span_bounds

    def _calibrated(self, spans: pa.Array, classes: np.ndarray) -> "LanguageModel":
        """Return a copy with scores calibrated on held-out spans by temperature scaling."""
        logits, _, lengths = self._read(spans)
        temperature = fit_temperature(logits[lengths > 0], classes[lengths > 0])
        return replace(self, weights=self.weights / temperature)

    def _limits(
        self, samples: pa.Array, source_ids: np.ndarray, unique_source_ids: np.ndarray
    ) -> tuple[list[float], list[float]]:
        """Return the mean length and the familiarity threshold of each length bin.

        The threshold is the bin's 1st percentile of familiarity minus ``_FOREIGN_FRACTION``.
        Samples are scored leave-one-out: a subword seen only in the sample's source text counts as
        unseen. A language therefore needs no held-out texts, and the fewer texts it has, the more
        lenient its thresholds are.
        """
        buckets, segment_ids = self._subwords(samples)
        is_familiar = self.is_known[buckets] & (
            unique_source_ids[buckets] != source_ids[segment_ids]
        )
        lengths = np.bincount(segment_ids)
        n_familiar = np.bincount(segment_ids, is_familiar)
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        n_groups = np.clip(len(by_length) // _SPANS_PER_GROUP, 1, _LENGTH_GROUPS)
        groups = np.array_split(by_length, n_groups)
        quantiles = [
            np.quantile(n_familiar[group] / lengths[group], 0.01) for group in groups
        ]
        return [lengths[group].mean() for group in groups], [
            q - _FOREIGN_FRACTION for q in quantiles
        ]


def _sample_training_data(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> tuple[list[str], list[str]]:
    """Sample distinct excerpts and their labels, sorted by label. Rare languages keep all rows."""
    docs = select_texts(labelled_docs, col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    row_hash = pmod(xxhash64(lit(config.seed), "doc_id", "text"), 1 << 31)
    max_offset = greatest(length("text") - config.excerpt_chars, lit(0))
    first_char = (row_hash % (max_offset + 1) + 1).cast("int")
    excerpt = substring("text", first_char, config.excerpt_chars)
    # Approximate the row's rank in a random ordering of the rows of its language.
    approx_rank = row_hash / (1 << 31) * col("count")
    lang_counts = stage(docs.groupBy("lang").count())
    # Oversample to twice the per-language quota to compensate for rare languages and duplicates.
    max_rank = 2 * math.ceil(config.max_rows / max(lang_counts.n_rows, 1))
    sample = (
        attach(docs, lang_counts, "lang", spread_by=["doc_id"])
        .where(approx_rank <= max_rank)
        .select(approx_rank.alias("turn"), "lang", excerpt.alias("excerpt"))
        .where(col("excerpt").rlike(r"\p{L}"))
        .groupBy("lang", "excerpt")
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "lang", "excerpt")
        .limit(config.max_rows)
        .toArrow()
        .sort_by("lang")
    )
    return sample["excerpt"].to_pylist(), sample["lang"].to_pylist()


def _sample_random_spans(
    texts: Sequence[str], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample word spans with their text indices, favoring short spans since they are hardest."""
    spans = []
    for text in texts:
        words = text.split()
        lengths = (_LONGEST_SPAN ** rng.random(_SPANS_PER_TEXT)).astype(int)
        starts = rng.integers(np.maximum(len(words) - lengths, 0) + 1)
        spans += [
            " ".join(words[start : start + n]) for start, n in zip(starts, lengths)
        ]
    return pa.array(spans, pa.string()), np.repeat(
        np.arange(len(texts)), _SPANS_PER_TEXT
    )


def _sum_pool(
    table: np.ndarray, indices: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the rows of ``table`` at ``indices`` per segment. ``segment_ids`` must be sorted."""
    sums = np.zeros((n_segments, table.shape[1]))
    for start in range(0, len(indices), _SLAB):
        chunk = slice(start, start + _SLAB)
        segment_starts = np.flatnonzero(np.diff(segment_ids[chunk], prepend=-1))
        sums[segment_ids[chunk][segment_starts]] += np.add.reduceat(
            table.take(indices[chunk], axis=0), segment_starts
        )
    return sums
