"""Helpers for applying vectorized functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from matinee.llm.documents import select_texts, sanitized_text
from matinee.llm.workers import release_memory

CHUNK_BYTES = 1 << 20
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap. The setting is
    read at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting batches to a few megabytes."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``size`` bytes plus one text."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1] // size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[..., Mapping],
    schema: str,
    reads: Sequence[str] = (),
    keeps: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``keeps`` columns, and the columns ``func`` computes for each text.

    ``func`` receives Arrow arrays: a chunk of texts, followed by the columns listed in ``reads``.
    It returns a mapping from each column name in ``schema`` to its values.
    """
    texts_df = select_texts(docs, *dict.fromkeys([*reads, *keeps]))
    keep_cols = ["doc_id", *keeps]
    output_schema = StructType(
        [*(texts_df.schema[name] for name in keep_cols), *DataType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            outputs = func(chunk["text"], *(chunk[name] for name in reads))
            yield pa.RecordBatch.from_pydict(
                {n: chunk[n] for n in keep_cols} | outputs, arrow_schema
            )

    return map_batches(texts_df, process_partition, output_schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, in one pass. Only the text leaves the JVM."""
    _limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            masks = [
                predicate(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
            yield pa.chunked_array(masks, pa.bool_()).combine_chunks()
        release_memory()

    return docs.where(predicate_udf(sanitized_text()))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive ``offsets``. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
