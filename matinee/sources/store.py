"""Versioned storage for a job's outputs, modified only through atomic commits.

Spark writes each output of a commit as plain files in a new folder, ``<name>/version=<commit>``.
The commit marker ``_commits/<number>`` lists the folders that make up every output as of that
commit. It is created atomically, and only one writer can create it. Nothing is overwritten or
deleted, so a job can fail at any point: readers still see the last committed state, and the job is
safe to rerun.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct, xxhash64
from pyspark.sql.types import DataType

from matinee.concurrency import run_concurrently
from matinee.functions.numeric import hash_bucket
from matinee.operators.joins import semi_join, stage_join_keys
from matinee.operators.staging import stage
from matinee.session import new_scratch_path, shuffle_partitions, tile_bytes
from matinee.sources import files
from matinee.sources.schemas import CSV_OPTIONS

# Keys are hashed, so sampling this many buckets is enough to estimate the average bucket size.
_MEASURED_PARTS = 16


@dataclass(frozen=True)
class Table:
    """A Parquet table written incrementally: by upserts if it has keys, otherwise by appends.

    A large keyed table is hash-bucketed by its first key into ``part=<n>`` folders, and an upsert
    rewrites the affected buckets. Files are sorted by ``sort_by``, or by the keys if it is empty,
    to maximize data skipping in lookups.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort rows within partitions by the table's sort columns, if it has any."""
        sort_columns = self.sort_by or self.keys
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def part(self, n_buckets: int) -> Column:
        """Return the hash bucket of each row of a keyed table, based on its first key."""
        key_field = DataType.fromDDL(self.schema)[self.keys[0]]
        return hash_bucket(n_buckets, col(key_field.name).cast(key_field.dataType))


class Store:
    """The committed tables under one folder, at the latest commit or ``as_of`` a commit number."""

    def __init__(self, spark: SparkSession, path: str, as_of: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.as_of = as_of

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Store":
        """Return the store at ``output_dir``, or a new one in the shared scratch folder."""
        return cls(spark, output_dir or new_scratch_path(spark, job_name))

    def last_commit(self) -> int:
        """Return the latest commit number, or -1. Numbers are contiguous, so use binary search."""
        if self.as_of is not None:
            return self.as_of

        def is_unused(commit_number: int) -> bool:
            return not files.exists(self.spark, self._marker(commit_number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)
            - 1
        )

    def last_batch(self) -> int | None:
        """Return the latest commit's batch ID: -1 if there is no commit, None if it has no ID."""
        return self._state()["batch"]

    def snapshot(self) -> "Store":
        """Return a view pinned to the latest commit, for consistent reads across tables."""
        return Store(self.spark, self.path, as_of=self.last_commit())

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator["Commit"]:
        """Collect writes and commit them atomically if the block exits without an error.

        Uses optimistic concurrency control: the commit fails if another writer has committed since
        it began, or since this snapshot was taken.
        """
        commit = Commit(self.snapshot())
        yield commit
        commit.flush()
        marker_path = self._marker(commit.store.as_of + 1)
        state = {"batch": batch_id, "outputs": commit.outputs}
        try:
            files.create_marker(self.spark, marker_path, json.dumps(state))
        except FileExistsError as error:
            raise RuntimeError(f"Another writer has created {marker_path}.") from error

    def publish(self, outputs: Mapping[str, DataFrame]) -> "Store":
        """Replace several outputs in one commit."""
        with self.commit() as commit:
            commit.replace(outputs)
        return self

    def folders(self, name: str) -> list[str]:
        """Return the folders holding an output's current files, which any tool can read."""
        return self._in_full(name, self._state()["outputs"].get(name, []))

    def location(self, name: str) -> str | None:
        """Return the path of a single-folder output, or None if it was never committed."""
        first, *others = self.folders(name) or [None]
        if others:
            raise ValueError(
                f"{name!r} has several folders; read it as a Table instead."
            )
        return first

    def latest(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet output."""
        location = self.location(name)
        if location is None:
            raise FileNotFoundError(
                f"{self.path} holds no committed output named {name!r}."
            )
        return self.spark.read.parquet(location)

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. The table is empty before its first commit."""
        return self._scan(table, self._state()["outputs"].get(table.name, []))

    def lookup(
        self, table: Table, keys_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current rows that match ``keys_df`` on ``on``, by default the table's keys.

        Buckets and partitions that cannot contain a match are pruned. The table is not shuffled as
        long as there are few lookup keys, as in an incremental load.
        """
        folders, on = self._state()["outputs"].get(table.name, []), on or table.keys
        if (
            folders
            and table.partition_by
            and (partition_column := table.partition_by[0]) in on
        ):
            keys_df = stage_join_keys(
                keys_df, on, partitions=collect_set(partition_column)
            )
            partition_filter = col(partition_column).isin(
                list(keys_df.totals["partitions"])
            )
            return semi_join(
                self._scan(table, folders).where(partition_filter), keys_df, on
            )
        if len(folders) > 1 and table.keys and table.keys[0] in on:
            keys_df = stage_join_keys(
                keys_df, on, parts=collect_set(table.part(len(folders)))
            )
            folders = [folders[bucket_id] for bucket_id in keys_df.totals["parts"]]
        return (
            semi_join(self._scan(table, folders), keys_df, on)
            if folders
            else self._scan(table, [])
        )

    def _state(self) -> dict:
        """Load the state from the latest commit marker, skipping any left empty by a power loss."""
        for commit_number in range(self.last_commit(), -1, -1):
            if text := files.read_marker(self.spark, self._marker(commit_number)):
                if not text.startswith("{"):
                    raise ValueError(
                        f"{self.path} has an older layout. Choose a new folder."
                    )
                return json.loads(text)
        return {"batch": -1, "outputs": {}}

    def _marker(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}"

    def _in_full(self, name: str, folders: Sequence[str | None]) -> list[str]:
        return [f"{self.path}/{name}/{folder}" for folder in folders if folder]

    def _scan(self, table: Table, folders: Sequence[str | None]) -> DataFrame:
        if not any(folders):
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.path}/{table.name}")
        return reader.parquet(*self._in_full(table.name, folders)).drop("version")


class Commit:
    """The pending writes of one commit, which run concurrently when it ends.

    Each table may be written only once per commit. ``store`` is the snapshot before the commit, and
    ``outputs`` maps each output to its folders after it.
    """

    def __init__(self, store: Store):
        self.store = store
        self.outputs = store._state()["outputs"]
        self._version = f"version={store.as_of + 1:010d}-{uuid.uuid4().hex[:12]}"
        self._pending: list[Callable] = []

    def location(self, name: str) -> str:
        """Flush and return the folder of an output passed to ``replace``, for pre-commit checks."""
        self.flush()
        return self._folder(name)

    def latest(self, name: str) -> DataFrame:
        """Read back an uncommitted Parquet output passed to ``replace``."""
        return self.store.spark.read.parquet(self.location(name))

    def replace(self, outputs: Mapping[str, DataFrame]) -> None:
        """Replace outputs in full, as CSV or JSON if the name has that suffix, else as Parquet."""
        for name, df in outputs.items():
            if name.endswith(".csv"):
                writer = df.write.format("csv").options(**CSV_OPTIONS, lineSep="\n")
            elif name.endswith(".json"):
                writer = df.write.format("json").option("ignoreNullFields", False)
            else:
                writer = df.write.format("parquet")
            self._write(writer, name, kept=[])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table without keys."""
        if table.partition_by:
            # Range partitioning gives a small partition one file and splits a skewed one across
            # many tasks.
            n_tasks = shuffle_partitions(self.store.spark)
            df = df.repartitionByRange(
                n_tasks, *table.partition_by, xxhash64(*df.columns)
            )
        writer = (
            table.in_file_order(df)
            .write.format("parquet")
            .partitionBy(*table.partition_by)
        )
        self._write(writer, table.name, kept=self.outputs.get(table.name, []))

    def upsert(
        self, table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``delete`` unless they are also in ``df``."""
        changes_df = df.withColumn("stays", lit(True))
        if delete is not None:
            changes_df = changes_df.unionByName(
                delete.select(*table.keys), allowMissingColumns=True
            )
        self._change(table, changes_df, if_new=df)

    def synchronize(self, table: Table, df: DataFrame) -> None:
        """Make a keyed table match ``df`` by upserting and deleting only the rows that differ."""
        existing_df = self.store.read(table)
        new_values = col("new")
        values = struct(
            *(column for column in existing_df.columns if column not in table.keys)
        )
        changes_df = (
            df.select(*table.keys, values.alias("new"))
            .join(
                existing_df.select(*table.keys, values.alias("old")),
                list(table.keys),
                "full",
            )
            .where(~new_values.eqNullSafe(col("old")))
            .select(*table.keys, "new.*", new_values.isNotNull().alias("stays"))
        )
        self._change(table, changes_df, if_new=df)

    def flush(self) -> None:
        """Run the pending writes. They remain invisible to readers until the commit completes."""
        pending, self._pending = self._pending, []
        run_concurrently(self.store.spark, *pending)

    def _change(self, table: Table, changes_df: DataFrame, if_new: DataFrame) -> None:
        if any(self.outputs.get(table.name, [])):
            self._pending.append(
                partial(self._rewrite_touched_parts, table, changes_df)
            )
        else:
            self.replace({table.name: table.in_file_order(if_new)})

    def _rewrite_touched_parts(self, table: Table, changes_df: DataFrame) -> None:
        """Merge changes into the affected buckets by copy-on-write.

        If the average bucket exceeds the tile size, the whole table is rewritten into more buckets.
        """
        spark = self.store.spark
        buckets = self.outputs[table.name]
        folder = self._folder(table.name)
        sample = buckets[:_MEASURED_PARTS]
        sizes = [
            files.total_bytes(spark, path)
            for path in self.store._in_full(table.name, sample)
        ]
        fill_ratio = sum(sizes) / len(sample) / tile_bytes(spark)
        n_buckets = (
            len(buckets) * math.ceil(2 * fill_ratio) if fill_ratio > 1 else len(buckets)
        )
        staged = stage(changes_df, touched=collect_set(table.part(len(buckets))))
        if not staged.n_rows:
            return
        affected_ids = (
            range(len(buckets))
            if n_buckets > len(buckets)
            else set(staged.totals["touched"])
        )
        merged_df = (
            self.store._scan(table, [buckets[bucket_id] for bucket_id in affected_ids])
            .join(staged.for_join(), list(table.keys), "left_anti")
            .unionByName(staged.frame.where("stays").drop("stays"))
            .withColumn("part", table.part(n_buckets))
        )
        output_df = merged_df.hint("rebalance", "part") if n_buckets > 1 else merged_df
        output_df.sortWithinPartitions("part", *table.keys).write.partitionBy(
            "part"
        ).parquet(folder)
        written = {
            name: f"{self._version}/{name}" for name in files.list_names(spark, folder)
        }
        unchanged = {
            n: bucket for n, bucket in enumerate(buckets) if n not in affected_ids
        }
        self.outputs[table.name] = [
            written.get(f"part={n}", unchanged.get(n)) for n in range(n_buckets)
        ]

    def _write(self, writer: DataFrameWriter, name: str, kept: Sequence[str]) -> None:
        self.outputs[name] = [*kept, self._version]
        self._pending.append(partial(writer.save, self._folder(name)))

    def _folder(self, name: str) -> str:
        return f"{self.store.path}/{name}/{self._version}"
