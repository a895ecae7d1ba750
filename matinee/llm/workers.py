"""Model caching and memory management for Python workers."""

import gc
import pickle

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and malloc otherwise hold it while the worker idles."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class BroadcastModel:
    """A size-bounded model that each worker deserializes once and caches while its tasks use it.

    Unlike a plain broadcast, it also serializes the model's classes, so workers don't need the
    package installed.
    """

    def __init__(self, spark: SparkSession, model: object):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    @property
    def value(self):
        """This process's copy of the model, deserialized on first access."""
        state = self._box.value
        if "packed" in state:
            # A previous model and its caches form reference cycles, which only the GC can free.
            gc.collect()
            release_memory()
            state["model"] = pickle.loads(state.pop("packed"))
        return state["model"]
