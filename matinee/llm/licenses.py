"""Detect license notices with a paragraph classifier and confirm them by template matching.

Classification is multi-label: each license family, plus ``unknown`` (any other license), has its
own logistic regression over sparse word n-grams. The models are trained on noisy copies of known
notices embedded in a bounded sample of corpus text, with legal text that grants nothing as negative
examples. A family is reported only if its calibrated probability is high enough and the paragraph
matches most of one of its templates.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, split, xxhash64

from matinee.llm.batches import lengths_to_offsets, map_texts
from matinee.llm.calibration import fit_temperature
from matinee.llm.documents import select_texts
from matinee.llm.license_notices import (
    LICENSE_CLAUSES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    LICENSE_NAMES,
    NOTICES,
    OTHER_NOTICES,
)
from matinee.llm.words import NOT_PUNCTUATION, TokenizedTexts
from matinee.llm.workers import BroadcastModel

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

_NGRAM_WIDTHS = (1, 2, 3)
_MIN_FRAGMENT_LENGTH = 6
# Clauses from any license resemble grants, so an unknown license needs a near-complete match.
_UNNAMED_MATCH_THRESHOLD = 0.8
_PARAGRAPH_BREAK_PATTERN = re.compile(
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\n]*+\n))"
)
_LEGAL_TERMS_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permi(ssion|tted)|public domain|prohibited"
_NEGATION_PATTERN = re.compile(
    r"(?i)(?:\b(?:not|never|no longer)|n't)\s+(?:\w+\s+)?"
    r"(?:licen[cs]ed|released|distributed|available|covered)\s+(?:under|by)\b"
    r"(?:(?!\bbut\b|[.;!?](?!\w))[\s\S])*"
)
_MULTI_LICENSE_TAG_PATTERN = re.compile(
    r"(?i:(?:SPDX-)?License(?:-Identifier)?:)(?=.*? (?:OR|AND) ).*"
)
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"(?im)^(?>.*?(?:copyright|©|\(c\)))(?:.*+\s++){0,2}?.*all\s+rights\s+reserved"
)
_FINDING_SCHEMA = (
    "start: bigint, end: bigint, family: string, predicted: string, probability: double, "
    "template_match: double"
)


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Training settings for the license classifier.

    The background sample has at most ``max_lines`` lines of up to ``max_line_chars`` characters.
    It is combined with the notices to generate ``examples_per_class`` examples per class, a fifth
    of which are held out for calibration.
    """

    max_lines: int = 2000
    max_line_chars: int = 2000
    examples_per_class: int = 400
    word_noise: float = 0.05
    steps: int = 300
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class LicenseClassifier:
    """A multi-label classifier with hashed n-gram features and templates for each license family.

    A template is a set of word bigrams. ``stock_pairs`` holds those shared by multiple classes.
    """

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: Mapping[str, Sequence[frozenset]]
    stock_pairs: frozenset

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        config: LicenseTrainingConfig = LicenseTrainingConfig(),
    ) -> "LicenseClassifier":
        """Train a classifier on ``notices``, using any text in ``docs`` as background."""
        notices_by_class = {UNKNOWN: OTHER_NOTICES, **notices}
        negatives = [
            *HARD_NEGATIVES,
            *LICENSE_CLAUSES,
            *(
                template.format(name)
                for template in MENTION_TEMPLATES
                for name in LICENSE_NAMES
            ),
        ]
        all_texts = pa.array(
            [
                text
                for texts in [negatives, *notices_by_class.values()]
                for text in texts
            ]
        )
        vocabulary = np.unique(
            np.concatenate([hashes for _, hashes in _hash_ngrams(all_texts)])
        )
        bigrams_by_class = (
            set().union(*map(_word_bigrams, texts))
            for texts in notices_by_class.values()
        )
        classes_per_bigram = Counter(chain.from_iterable(bigrams_by_class))
        model = cls(
            list(notices_by_class),
            vocabulary,
            np.zeros((len(vocabulary), len(notices_by_class)), np.float32),
            np.zeros(len(notices_by_class), np.float32),
            {
                family: list(map(_word_bigrams, texts))
                for family, texts in notices_by_class.items()
            },
            frozenset(
                bigram for bigram, count in classes_per_bigram.items() if count > 1
            ),
        )
        examples, labels = _generate_training_examples(
            [*notices_by_class.values()],
            negatives,
            _sample_background_lines(docs, config),
            config,
        )
        is_holdout = np.arange(len(labels)) % 5 == 0
        model._descend(examples.filter(~is_holdout), labels[~is_holdout], config)
        logits = model._logits(examples.filter(is_holdout)).reshape(-1, 1)
        temperature = fit_temperature(logits * [0, 1], labels[is_holdout].ravel())
        return replace(
            model, weights=model.weights / temperature, bias=model.bias / temperature
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.7,
        min_template_match: float = 0.6,
    ) -> DataFrame:
        """Return each ``doc_id`` with its sorted license ``families`` and supporting ``findings``.

        A paragraph ends at a line with no words, or after a line that ends a sentence. It yields
        one finding per class with probability above 0.5, in class order. A finding has ``start``
        and exclusive ``end`` offsets in code points, the ``predicted`` class, its ``probability``,
        and ``template_match``: the largest fraction of a template's bigrams found in the paragraph,
        provided at least one matched bigram is unique to the family. Its ``family`` is ``unknown``
        unless both scores meet their thresholds.

        Negated license statements are ignored, as is "all rights reserved" in a copyright line
        followed by a grant. Unconfirmed findings mark a document as ``unknown`` only if it has no
        confirmed finding. Null and empty texts yield empty lists, and ids don't affect the result.
        """
        broadcast_model = BroadcastModel(docs.sparkSession, self)

        def scan_batch(texts: pa.Array) -> dict:
            findings = broadcast_model.value.findings(
                texts, min_probability, min_template_match
            )
            families = [
                _select_families(doc_findings, min_probability)
                for doc_findings in findings
            ]
            return {"families": families, "findings": findings}

        schema = f"families array<string>, findings array<struct<{_FINDING_SCHEMA}>>"
        return map_texts(docs, scan_batch, schema)

    def findings(
        self, texts: pa.Array, min_probability: float, min_template_match: float
    ) -> list[list[dict]]:
        """Return each text's findings, one per paragraph and class with probability above 0.5."""
        paragraphs_by_doc = [
            _PARAGRAPH_BREAK_PATTERN.split(text) for text in texts.to_pylist()
        ]
        paragraphs = [paragraph for parts in paragraphs_by_doc for paragraph in parts]
        doc_starts = lengths_to_offsets(list(map(len, paragraphs_by_doc)))
        offsets = lengths_to_offsets([len(paragraph) + 1 for paragraph in paragraphs])
        probabilities = self._chances(paragraphs)
        findings_by_doc = [[] for _ in paragraphs_by_doc]
        for i, class_id in zip(*np.nonzero(probabilities > 0.5)):
            row = np.searchsorted(doc_starts, i, "right") - 1
            predicted = self.classes[class_id]
            start = offsets[i] - offsets[doc_starts[row]]
            match = self._template_match(predicted, _normalize_grants(paragraphs[i]))
            is_confirmed = (
                probabilities[i, class_id] >= min_probability
                and match >= min_template_match
            )
            findings_by_doc[row].append(
                {
                    "start": start + len(paragraphs[i]) - len(paragraphs[i].lstrip()),
                    "end": start + len(paragraphs[i].rstrip()),
                    "family": predicted if is_confirmed else UNKNOWN,
                    "predicted": predicted,
                    "probability": float(probabilities[i, class_id]),
                    "template_match": match,
                }
            )
        return list(map(_drop_superseded_copyrights, findings_by_doc, texts))

    def _chances(self, paragraphs: list[str]) -> np.ndarray:
        """Predict class probabilities. Only the few candidate notices are normalized and rescored."""
        probabilities = _sigmoid(self._logits(pa.array(paragraphs, pa.large_string())))
        candidates = np.flatnonzero(probabilities.max(axis=1) > 0.05)
        normalized = pa.array(
            [_normalize_grants(paragraphs[i]) for i in candidates], pa.large_string()
        )
        probabilities[candidates] = _sigmoid(self._logits(normalized))
        return probabilities

    def _template_match(self, family: str, paragraph: str) -> float:
        bigrams = _word_bigrams(paragraph)
        distinctive = bigrams if family == UNKNOWN else bigrams - self.stock_pairs
        templates = [
            template
            for template in self.templates.get(family, ())
            if template & distinctive
        ]
        return max(
            (len(bigrams & template) / len(template) for template in templates),
            default=0.0,
        )

    def _features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse binary paragraph-by-n-gram matrix."""
        flat_indices = []
        for rows, hashes in _hash_ngrams(paragraphs):
            columns = (
                pc.index_in(hashes, pa.array(self.vocabulary)).fill_null(-1).to_numpy()
            )
            flat_indices.append((rows * len(self.vocabulary) + columns)[columns >= 0])
        return np.divmod(
            pc.unique(np.concatenate(flat_indices)).to_numpy(), len(self.vocabulary)
        )

    def _logits(self, paragraphs: pa.Array) -> np.ndarray:
        rows, columns = self._features(paragraphs)
        return (
            _sparse_dense_matmul(rows, columns, self.weights, len(paragraphs))
            + self.bias
        )

    def _descend(
        self, examples: pa.Array, labels: np.ndarray, config: LicenseTrainingConfig
    ) -> None:
        """Minimize the L2-regularized cross-entropy by gradient descent with momentum."""
        rows, columns = self._features(examples)
        weight_step = np.zeros_like(self.weights)
        bias_step = np.zeros_like(self.bias)
        for _ in range(config.steps):
            logits = (
                _sparse_dense_matmul(rows, columns, self.weights, len(labels))
                + self.bias
            )
            errors = _sigmoid(logits) - labels
            gradient = _sparse_dense_matmul(
                columns, rows, errors, len(self.weights)
            ) / len(labels)
            weight_step = 0.95 * weight_step - gradient - config.penalty * self.weights
            bias_step = 0.95 * bias_step - errors.mean(axis=0)
            self.weights[:] += weight_step
            self.bias[:] += bias_step


def _normalize_grants(paragraph: str) -> str:
    """Remove negated clauses and expand multi-license tags into one tag per license."""

    def expand_tag(match: re.Match) -> str:
        return re.sub(r" (?:OR|AND) ", f" {match[0].partition(':')[0]}: ", match[0])

    return _MULTI_LICENSE_TAG_PATTERN.sub(
        expand_tag, _NEGATION_PATTERN.sub(" ", paragraph)
    )


def _drop_superseded_copyrights(findings: list[dict], text: pa.Scalar) -> list[dict]:
    """Drop proprietary findings for copyright lines with a grant in or right after the paragraph."""
    grant_starts = [
        f["start"] for f in findings if f["family"] not in (UNKNOWN, PROPRIETARY)
    ]
    if not grant_starts:
        return findings
    content = text.as_py()
    line_ends = [match.end() for match in _COPYRIGHT_LINE_PATTERN.finditer(content)]

    def is_superseded(start: int, end: int) -> bool:
        line_idx = bisect_left(line_ends, start)
        grant_idx = bisect_left(grant_starts, start)
        if line_idx == len(line_ends) or grant_idx == len(grant_starts):
            return False
        return line_ends[line_idx] <= end and not re.search(
            r"\w", content[end : grant_starts[grant_idx]]
        )

    return [
        f
        for f in findings
        if f["family"] != PROPRIETARY or not is_superseded(f["start"], f["end"])
    ]


def _select_families(findings: list[dict], min_probability: float) -> list[str]:
    confident = [f for f in findings if f["probability"] >= min_probability]
    confirmed = {f["family"] for f in confident} - {UNKNOWN}
    if any(
        f["predicted"] == UNKNOWN and f["template_match"] >= _UNNAMED_MATCH_THRESHOLD
        for f in confident
    ):
        confirmed.add(UNKNOWN)
    return sorted(confirmed or {f["family"] for f in findings})


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply a sparse binary matrix, given as row and column indices, by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, values[columns], n_rows) for values in dense.T]
    )


def _hash_ngrams(paragraphs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the paragraph indices and hashes of all n-grams, one pair of arrays per width."""
    tokens = TokenizedTexts(paragraphs, NOT_PUNCTUATION, lower=True)
    for width in _NGRAM_WIDTHS:
        starts, hashes = tokens.windows(width)
        yield tokens.rows[starts], hashes


def _word_bigrams(text: str) -> frozenset:
    """Return the set of word bigrams, excluding any that span a template placeholder."""
    parts = (re.findall(r"[^\W_]+", part) for part in text.lower().split("{}"))
    return frozenset(chain.from_iterable(map(pairwise, parts)))


def _sample_background_lines(
    docs: DataFrame, config: LicenseTrainingConfig
) -> list[str]:
    """Sample distinct lines from the corpus, excluding any that might be about licensing."""
    line = col("line")
    sample_modulus = max(docs.count() // config.max_lines, 1)
    sample = (
        select_texts(docs)
        .where(pmod(xxhash64(lit(config.seed), "doc_id", "text"), sample_modulus) == 0)
        .select("doc_id", explode(split("text", "\n")).alias("line"))
        .where(F.length(line).between(1, config.max_line_chars))
        .select(xxhash64(lit(config.seed), "doc_id", line).alias("turn"), line)
        .orderBy("turn", line)
        .limit(config.max_lines)
        .toArrow()
    )
    lines = dict.fromkeys(sample["line"].to_pylist())
    return [
        line
        for line in lines
        if line.split() and not re.search(_LEGAL_TERMS_PATTERN, line)
    ]


def _generate_training_examples(
    notices_by_class: Sequence[Sequence[str]],
    negatives: Sequence[str],
    corpus_lines: Sequence[str],
    config: LicenseTrainingConfig,
) -> tuple[pa.Array, np.ndarray]:
    """Generate synthetic paragraphs and their multi-hot labels.

    Examples are truncated or noisy notices from one or two classes, often surrounded by background
    text. Examples built from ``negatives`` have no positive label.
    """
    rng = np.random.default_rng(config.seed)
    background = [*corpus_lines, *HARD_NEGATIVES]

    def random_choice(choices: Sequence):
        return choices[rng.integers(len(choices))]

    def random_token() -> str:
        return f"w{rng.integers(1 << 30)}"

    def augment(template: str) -> str:
        words = template.replace("{}", random_token()).split()
        if len(words) >= 3 * _MIN_FRAGMENT_LENGTH and rng.random() < 0.5:
            length = rng.integers(_MIN_FRAGMENT_LENGTH, len(words) // 2 + 1)
            words = random_choice([words[:length], words[-length:]])
        noisy_words = (
            (
                word
                if rng.random() > config.word_noise
                else random_choice(["", random_token()])
            )
            for word in words
        )
        prefix, suffix = (
            random_choice(["", "", random_choice(background)]) for _ in range(2)
        )
        return " ".join([prefix, *noisy_words, suffix])

    def sample_isolated_words() -> str:
        """Build a negative from isolated notice words, so single words can't decide a class."""
        words = random_choice(random_choice(notices_by_class)).split()
        return " {} ".join(random_choice(words) for _ in range(rng.integers(1, 5)))

    n = config.examples_per_class
    label_sets = [
        [class_id] for class_id in range(len(notices_by_class)) for _ in range(n)
    ]
    label_sets += rng.integers(
        1, len(notices_by_class), (n * len(notices_by_class) // 4, 2)
    ).tolist()
    texts = [
        " ".join(
            augment(random_choice(notices_by_class[class_id])) for class_id in class_ids
        )
        for class_ids in label_sets
    ]
    texts += [
        augment(text)
        for _ in range(2 * n)
        for text in (sample_isolated_words(), random_choice(negatives))
    ]
    labels = np.zeros((len(texts) + len(background), len(notices_by_class)), int)
    for row, class_ids in enumerate(label_sets):
        labels[row, class_ids] = 1
    return pa.array(texts + background), labels
