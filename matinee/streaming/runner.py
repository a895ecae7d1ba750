"""Run a streaming query that writes each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.staging import materialize
from matinee.session import settings
from matinee.sources import files
from matinee.sources.store import Commit, Store

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame, store: Store, apply_batch: Callable[[DataFrame, Commit], None]
) -> None:
    """Process all currently available input, then stop.

    Each batch's writes form one commit tagged with the batch ID. If the job stopped before that
    commit, the batch is replayed against unchanged tables; if after, the replay writes nothing.
    This stream must therefore be the store's only writer.
    """
    checkpoint_dir = f"{store.path}/_stream"
    last_batch = store.last_batch()
    if last_batch is None or last_batch > _last_started_batch(
        store.spark, checkpoint_dir
    ):
        raise RuntimeError(f"{store.path} holds commits that this stream did not make.")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Execute the batch's stateful plan once and in full, which is required even on replay.
        materialized = materialize(batch)
        if batch_id > store.last_batch():
            # Spark disables AQE for stateful streams; re-enable it, as the rest is a batch job.
            aqe_enabled = settings(
                materialized.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            )
            with aqe_enabled, store.commit(batch_id) as commit:
                apply_batch(materialized, commit)

    with settings(store.spark, _ROCKSDB_STATE_CONF):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _last_started_batch(spark: SparkSession, checkpoint_dir: str) -> int:
    names = files.list_names(spark, f"{checkpoint_dir}/offsets")
    return max((int(name) for name in names if name.isdigit()), default=-1)
