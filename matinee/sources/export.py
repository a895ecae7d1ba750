"""Export CSV folders to fixed paths, for tools that cannot read the library's versioned outputs."""

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.concurrency import run_concurrently
from matinee.sources import files
from matinee.sources.schemas import CSV_OPTIONS

_EXPORTED = "_EXPORTED"


@contextmanager
def csv_export(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> Iterator[str]:
    """Write tables to a staging folder, yield its path for validation, then publish them.

    Each table is moved to ``<folder>/<name>``. A previous export at that path is archived under
    ``_earlier``; anything else there raises FileExistsError. Publishing is not atomic: a failure
    between two moves leaves a mix of complete tables from both exports, or one table missing,
    until the job is rerun.
    """
    existing_names = [
        name for name in tables if files.exists(spark, f"{folder}/{name}")
    ]
    for name in existing_names:
        if not files.exists(spark, f"{folder}/{name}/{_EXPORTED}"):
            raise FileExistsError(f"{folder}/{name} is not an earlier export.")
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder}/_drafts/{run_id}"

    def write_table(name: str) -> None:
        tables[name].write.options(**CSV_OPTIONS, lineSep="\n").csv(
            f"{staging_dir}/{name}"
        )
        files.create_marker(spark, f"{staging_dir}/{name}/{_EXPORTED}")

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
    yield staging_dir
    for name in tables:
        if name in existing_names:
            files.rename_path(
                spark, f"{folder}/{name}", f"{folder}/_earlier/until-{run_id}/{name}"
            )
        files.rename_path(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
