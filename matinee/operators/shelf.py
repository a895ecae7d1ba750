"""Write model blocks to shared storage once, for tasks to read directly.

A shuffle would write a copy of a block for every task that needs it, so its size would grow with
the number of queries. A broadcast would send the block through the driver. In shared storage each
block is stored once, and a retried task simply reads it again.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from matinee.session import allows_direct_reads, new_scratch_path, get_shared_dir
from matinee.sources import files

# Approximate number of values per batch, and buffer size in bytes, when reading a block.
_BATCH_VALUES, _BUFFER_BYTES = 1 << 18, 1 << 20


def is_arrow_readable(spark: SparkSession) -> bool:
    """Return whether PyArrow can open the shared directory (a mount, HDFS, S3, GCS or Azure)."""
    if not allows_direct_reads(spark):
        return False
    try:
        file_system, path = _resolve_filesystem(
            files.uri_of(spark, get_shared_dir(spark))
        )
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def shelve(rows: DataFrame) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Write ``rows`` as Parquet partitioned by ``block``, and return a block reader for tasks.

    The reader yields one block's rows in small batches, optionally with a subset of columns. The
    files are deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "shelf")
    rows.write.partitionBy("block").parquet(scratch_dir)
    files.delete_on_exit(spark, scratch_dir)
    uri = files.uri_of(spark, scratch_dir)
    existing_partitions = set(files.list_names(spark, scratch_dir))

    def read_block(
        block: int, columns: Sequence[str] | None = None
    ) -> Iterator[pa.RecordBatch]:
        if (partition := f"block={block}") not in existing_partitions:
            return
        file_system, path = _resolve_filesystem(uri)
        for file in file_system.get_file_info(fs.FileSelector(f"{path}/{partition}")):
            if file.extension == "parquet":
                yield from _read_batches(file_system, file.path, columns)

    return read_block


def _read_batches(
    file_system: fs.FileSystem, path: str, columns: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    with pq.ParquetFile(
        path, filesystem=file_system, buffer_size=_BUFFER_BYTES
    ) as reader:
        for group_index in range(reader.num_row_groups):
            row_group = reader.metadata.row_group(group_index)
            n_values = sum(
                row_group.column(i).num_values for i in range(row_group.num_columns)
            )
            batch_size = max(row_group.num_rows * _BATCH_VALUES // max(n_values, 1), 1)
            yield from reader.iter_batches(
                batch_size, [group_index], columns, use_threads=False
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
