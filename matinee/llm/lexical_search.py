"""BM25 top-k retrieval over a corpus for a set of queries, using exact integer arithmetic.

A score is the inner product of a query's term counts with a document's weighted, saturated term
frequencies. One pass vectorizes the texts and collects the corpus statistics. Each task then
searches its own documents with ball trees, and only its top hits per query are shuffled. Frequent
terms and duplicate documents are never grouped into a single partition, which avoids skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, explode, size

from matinee.functions.numeric import hash_bucket
from matinee.llm.ball_tree import TopInnerProducts, SparseRows
from matinee.llm.batches import to_list_array, map_batches, map_texts
from matinee.llm.documents import text_key, sanitized_text
from matinee.llm.words import NOT_PUNCTUATION, TokenizedTexts
from matinee.llm.workers import BroadcastModel
from matinee.operators.arrays import flat, lengths
from matinee.operators.joins import attach
from matinee.operators.ranking import top_per_group
from matinee.operators.staging import Staged, stage

# Queries are broadcast in blocks of about this many bytes. Each block scans the corpus once.
BLOCK_BYTES = 1 << 20
# Approximate number of nonzero document vector entries per ball tree.
TREE_ENTRIES = 1 << 20

_MERGE_SALTS = 64
_VECTORS = "n_terms bigint, terms array<int>, tfs array<int>"
_HITS = "text_key binary, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 cannot be negative, and b lies between 0 and 100 %.")

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weights, in thousandths, for the given document frequencies."""
        idfs = (
            math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def saturated(
        self, vectors: pa.RecordBatch, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return the saturated ``tfs``, in millionths of a term's maximum contribution."""
        tfs = flat(vectors["tfs"]).astype(np.int64)
        # Use Python integers because this product overflows 64 bits on a large corpus.
        rel_lengths = (
            self.b_percent * n_docs * flat(vectors["n_terms"]).astype(object) // n_terms
        )
        norms = np.repeat(
            100 - self.b_percent + rel_lengths.astype(np.int64), lengths(vectors["tfs"])
        )
        return 1_000_000_000 * tfs // (1000 * tfs + self.k1_tenths * norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    params: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the exact top ``n`` documents by BM25 score for each item (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are runs
    of ASCII letters, digits and characters from any other script, with A to Z lowercased. A term
    repeated in an item counts once per occurrence. Only positive scores are returned. Ties are
    broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms: such items produce no rows, and such documents are excluded
    from both the results and the corpus statistics. Texts are never truncated. Documents and items
    are not deduplicated, so duplicate input rows produce repeated results. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if n < 1:
        raise ValueError(f"A list takes at least one document, not {n}.")
    queries = stage(items.select(text_key(), sanitized_text()).distinct())
    n_blocks = math.ceil(queries.n_bytes / block_bytes)
    hits = [docs.sparkSession.createDataFrame([], _HITS).limit(0)]
    for block_id in range(n_blocks):
        block = queries.frame.where(
            hash_bucket(n_blocks, "text_key") == block_id
        ).toArrow()
        hits += [
            _search(docs, batch, n, params)
            for batch in block.combine_chunks().to_batches()
        ]
    # Every task emits hits for every query, so take the top n in two stages, salting the first.
    order = [desc("score"), asc_nulls_last("doc_id")]
    salted = reduce(DataFrame.union, hits).withColumn(
        "salt", hash_bucket(_MERGE_SALTS, "doc_id")
    )
    candidates = top_per_group(salted, ["text_key", "salt"], order, n).drop("salt")
    top_hits = top_per_group(candidates, ["text_key"], order, n)
    item_hits = attach(items.select("item_id", text_key()), top_hits, "text_key")
    return item_hits.select("item_id", "rank", "doc_id", "score")


def _search(
    docs: DataFrame, queries: pa.RecordBatch, n: int, params: Bm25Params
) -> DataFrame:
    """Return each partition's top ``n`` documents per query for one block of queries."""
    tokens = _tokenize_terms(queries["text"])
    vocabulary = tokens.distinct
    vectors = _build_document_vectors(docs, vocabulary)
    n_docs = vectors.totals["n_docs"]
    n_terms = vectors.totals["n_terms"]
    weights = params.weights(
        _count_document_frequencies(vectors.frame, len(vocabulary)), n_docs
    )
    query_data = (
        queries["text_key"],
        _count_term_frequencies(tokens, tokens.codes),
        weights,
    )
    broadcast_queries = BroadcastModel(docs.sparkSession, query_data)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, query_vectors, term_weights = broadcast_queries.value
        top_k = TopInnerProducts(query_vectors, len(term_weights), n, label_width=2)
        for shard in _shards(batches):
            terms, ids = flat(shard["terms"]), shard["doc_id"]
            values = term_weights[terms] * params.saturated(shard, n_docs, n_terms)
            labels = np.column_stack([flat(ids.is_null()), flat(ids.fill_null(0))])
            top_k.search(SparseRows(lengths(shard["terms"]), terms, values), labels)
        rows, slots = np.nonzero(top_k.scores)
        is_null_id, doc_ids = top_k.labels[rows, slots].T
        columns = (
            keys.take(rows),
            pa.array(doc_ids, mask=is_null_id > 0),
            top_k.scores[rows, slots],
        )
        yield pa.record_batch(list(columns), ["text_key", "doc_id", "score"])

    return map_batches(vectors.frame.where(size("terms") > 0), search_partition, _HITS)


def _build_document_vectors(docs: DataFrame, vocabulary: pa.Array) -> Staged:
    """Compute and stage each document's length and term frequencies over the query vocabulary."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorize(texts: pa.Array) -> dict:
        tokens = _tokenize_terms(texts)
        term_ids = flat(
            pc.index_in(tokens.distinct, broadcast_vocabulary.value).fill_null(-1)
        )
        term_freqs = _count_term_frequencies(tokens, term_ids[tokens.codes])
        return {
            "n_terms": tokens.counts,
            "terms": to_list_array(
                term_freqs.terms.astype(np.int32), term_freqs.counts
            ),
            "tfs": to_list_array(term_freqs.values.astype(np.int32), term_freqs.counts),
        }

    totals = {"n_docs": count_if(col("n_terms") > 0), "n_terms": F.sum("n_terms")}
    return stage(map_texts(docs, vectorize, _VECTORS), columnar=True, **totals)


def _count_document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Count the documents containing each term of a block, collecting at most one row per term."""
    counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return doc_freqs


def _tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_PUNCTUATION, lower=True)


def _count_term_frequencies(tokens: TokenizedTexts, term_ids: np.ndarray) -> SparseRows:
    """Count term frequencies per text, given each token's term id (-1 if out of vocabulary)."""
    in_vocab = term_ids >= 0
    keys, counts = np.unique(
        tokens.rows[in_vocab] << 32 | term_ids[in_vocab], return_counts=True
    )
    row_sizes = np.bincount(keys >> 32, minlength=len(tokens.counts))
    return SparseRows(row_sizes, keys & 0xFFFFFFFF, counts)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into shards of at least ``TREE_ENTRIES`` entries, except for the last."""
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(flat(batch["terms"]))
        if n_entries >= TREE_ENTRIES:
            yield pa.concat_batches(buffer)
            buffer, n_entries = [], 0
    if n_entries:
        yield pa.concat_batches(buffer)
