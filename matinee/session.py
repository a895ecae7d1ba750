"""SparkSession setup and accessors for the session configuration used by the library."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

TILE_SIZE_SETTING = "spark.matinee.tileSize"
DEFAULT_TILE_SIZE = "256m"
BROADCAST_SIZE_SETTING = "spark.matinee.broadcastSize"
DEFAULT_BROADCAST_SIZE = "32m"
DIRECT_READS_SETTING = "spark.matinee.directReads"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. They do not require these settings."""
    defaults = {
        "spark.app.name": "matinee",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Keep Arrow batches small, since each task holds several copies outside the JVM heap.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # A job runs hundreds of small query plans. These settings let them reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map=defaults | dict(overrides or {})
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="matinee-")
    if (
        checkpoint_dir is None
        or posixpath.normpath(urlsplit(shared_dir).path) not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/matinee/{prefix}-{uuid.uuid4().hex}"


def tile_bytes(spark: SparkSession) -> int:
    """Return the per-task limit on model data, in bytes. Larger data is split into blocks."""
    return _parse_byte_size(spark.conf.get(TILE_SIZE_SETTING, DEFAULT_TILE_SIZE))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or a negative value if broadcasts are disabled.

    It applies to measured table sizes, so the default is higher than Spark's own threshold, which
    has to allow for inaccurate estimates.
    """
    if _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")) < 0:
        return -1
    return _parse_byte_size(
        spark.conf.get(BROADCAST_SIZE_SETTING, DEFAULT_BROADCAST_SIZE)
    )


def allows_direct_reads(spark: SparkSession) -> bool:
    """Return whether Python workers may read the shared directory directly (requires access)."""
    return spark.conf.get(DIRECT_READS_SETTING, "true").lower() == "true"


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(text: str) -> int:
    match = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", text.strip().lower())
    if match is None:
        raise ValueError(f"Not a size in bytes: {text!r}")
    number, unit = match.groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)
