"""Plain Python reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

Rows = list[tuple[int | None, str | None]]

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def basic_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams := windows(tokens, 8))
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def posteriors(label_matrix: list[list[int]], n_steps: int = 500) -> list[float]:
    """Estimate each text's probability of being good with unvectorized expectation-maximization."""
    probs = [0.9 * 0.3 ** votes.count(-1) for votes in label_matrix]
    for _ in range(n_steps):
        joint = []
        for label, weights in ((1, probs), (-1, [1 - prob for prob in probs])):
            accuracies = []
            for votes in zip(*label_matrix):
                correct_weight = sum(
                    weight for weight, vote in zip(weights, votes) if vote == label
                )
                total_weight = sum(
                    weight for weight, vote in zip(weights, votes) if vote
                )
                accuracies.append((correct_weight + 8) / (total_weight + 10))
            prior = (sum(weights) + 1) / (len(label_matrix) + 2)
            likelihoods = [
                {label: accuracy, -label: 1 - accuracy, 0: 1} for accuracy in accuracies
            ]
            joint.append(
                [
                    prior * math.prod(map(dict.get, likelihoods, votes))
                    for votes in label_matrix
                ]
            )
        probs = [good / (good + bad) for good, bad in zip(*joint)]
    return probs


def shingles(text: str | None) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    return frozenset(windows(tokens, min(5, len(tokens))) if tokens else ())


def connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    neighbors, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(neighbors):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbors[node]
    return roots


def find_near_duplicates(rows: Rows) -> list[tuple]:
    """Return each row's id, shingle count, component id, and whether it is kept."""
    shingled = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = list(
        {(doc_id, grams) for doc_id, grams in shingled if grams and doc_id is not None}
    )
    roots = connected_components(
        [
            (left_id, right_id)
            for i, (left_id, left_grams) in enumerate(candidates)
            for right_id, right_grams in candidates[:i]
            if 100 * len(left_grams & right_grams) >= 75 * len(left_grams | right_grams)
        ]
    )
    return [
        (i, len(grams), roots.get(i, i), roots.get(i, i) == i) for i, grams in shingled
    ]


def remove_repeated_spans(rows: Rows, width: int) -> list[tuple]:
    """Return each row's id, word count, removed word count, and remaining text."""
    first_doc_ids = {}
    for doc_id, text in sorted((i, text or "") for i, text in rows if i is not None):
        for window in windows(words(text), width):
            first_doc_ids.setdefault(window, doc_id)
    result = []
    for doc_id, text in rows:
        tokens, removed = words(text), set()
        for i, window in enumerate(windows(tokens, width)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(i, i + width))
        cleaned_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        result.append((doc_id, len(tokens), len(removed), cleaned_text))
    return result


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def is_contaminated(text: str | None, item: str | None) -> bool:
    """Return whether 11 of 13 aligned words match, or all words of an item shorter than 11."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    min_matches = min(len(item_words), 11)
    for shift in range(-len(item_words), len(doc_words)) if min_matches else ():
        aligned = enumerate(item_words, shift)
        matches = [
            i for i, word in aligned if 0 <= i < len(doc_words) and doc_words[i] == word
        ]
        if any(
            positions[-1] - positions[0] < 13
            for positions in windows(matches, min_matches)
        ):
            return True
    return False


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Return the distance from each position to the next lexicographically smaller suffix."""
    n = len(symbols)
    return [
        next(j for j in range(i + 1, n + 1) if symbols[j:] < symbols[i:]) - i
        for i in range(n)
    ]


def runs(items: list, min_length: int) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run by trying each period."""
    codes = np.unique(np.array(items, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(items) // 2 + 1):
        match_mask = (codes[period:] == codes[:-period]).tobytes()
        min_run = b"\1" * max(period, min_length - period)
        for match in (
            re.finditer(min_run + b"+", match_mask) if min_run in match_mask else ()
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapse_periodic_runs(
    text: str | None, min_length: int = 12
) -> tuple[list[tuple], list[str]]:
    """Return a text's periodic runs and the words left after cutting each to its first period."""
    word_runs = runs(words(text), min_length)
    dropped = {
        i
        for start, length, period in word_runs
        for i in range(start + period, start + length)
    }
    return word_runs, [word for i, word in enumerate(words(text)) if i not in dropped]


def bm25_top_n(docs: Rows, items: Rows, n: int = 10) -> list[tuple]:
    """Score all pairs and return each item's top n documents as (item_id, rank, doc_id, score)."""

    def count_terms(text: str | None) -> Counter:
        lowered = (text or "").encode().lower().decode()
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    bags = [
        (doc_id, bag, bag.total())
        for doc_id, text in docs
        if (bag := count_terms(text))
    ]
    n_terms = sum(size for *_, size in bags)
    doc_freqs = Counter(t for _, bag, _ in bags for t in bag)
    result = []
    for item_id, text in items:
        query_terms, hits = list(count_terms(text).elements()), []
        idfs = [
            int(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms
        ]
        for doc_id, bag, size in bags:
            norm = 25 + 75 * size * len(bags) // n_terms
            saturated_tfs = (
                10**9 * bag[term] // (1000 * bag[term] + 8 * norm)
                for term in query_terms
            )
            if score := sum(idf * tf for idf, tf in zip(idfs, saturated_tfs)):
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        result += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:n], start=1)]
    return result


def chat_windows(turns: list[tuple[str, str, int]], budget) -> list[tuple[list, list]]:
    """Return each window's repeated and new turns, given turns as (role, text, tokens)."""

    def count_tokens(selected_turns: list) -> int:
        return sum(tokens for *_, tokens in selected_turns)

    system = [turn for turn in turns[:1] if turn[0] == "system"]
    windows = []
    for position, turn in list(enumerate(turns))[len(system) :]:
        is_open = windows and position % budget.segment_turns
        if (
            is_open
            and count_tokens([*windows[-1][0], *windows[-1][1], turn])
            <= budget.max_tokens
        ):
            windows[-1][1].append(turn)
            continue
        history = turns[max(position - budget.history_turns, len(system)) : position]
        history_budget = min(
            budget.history_tokens, budget.max_tokens - count_tokens([*system, turn])
        )
        while history and count_tokens(history) > history_budget:
            history.pop(0)
        windows.append((system + history, [turn]) if windows else ([], [*system, turn]))
    return windows or [([], system)]


def find_boilerplate_lines(lines: list[str], min_texts: int = 5) -> set[int]:
    """Return boilerplate indices, assuming each line is its text's only shared line and has no plain data."""
    leaves, representatives = defaultdict(dict), {}
    for index, line in enumerate(lines):
        leaves[len(line.split()), *line.split()[:2]][index] = set(
            enumerate(line.split())
        )
    for (n_tokens, *_), leaf in leaves.items():
        min_matches = min(max(math.ceil(0.75 * n_tokens), 5), n_tokens)
        support = Counter(field for fields in leaf.values() for field in fields)
        frequent = sorted((n, field) for field, n in support.items() if n >= min_texts)
        frequent_by_line = {
            i: [field for _, field in frequent if field in leaf[i]] for i in leaf
        }
        candidates = {
            i: fields
            for i, fields in frequent_by_line.items()
            if len(fields) >= min_matches
        }

        def match_template(bucket: list[int]) -> list[int]:
            counts = Counter(
                field for i in bucket for field in candidates[i]
            ).most_common()
            template = dict(
                field for field, count in reversed(counts) if count >= min_texts
            )
            return [i for i in bucket if len(template.items() & leaf[i]) >= min_matches]

        branches, matched = defaultdict(list), match_template(list(candidates))
        for i, fields in candidates.items():
            for field in fields[: len(fields) - min_matches + 1]:
                branches[field].append(i)
        clusters = [matched, *([j for j in leaf if leaf[j] == leaf[i]] for i in leaf)]
        clusters += [
            match_template(branch)
            for branch in branches.values()
            if set(branch) - set(matched)
        ]
        for cluster in (members for members in clusters if len(members) >= min_texts):
            representatives |= {
                i: min(representatives.get(i, i), cluster[0]) for i in cluster
            }
    return {
        index
        for index, representative in representatives.items()
        if index != representative
    }
