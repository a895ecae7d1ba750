"""Tests that models are broadcast to workers with their code and released when no longer used."""

import weakref

import pyarrow as pa

from matinee.llm.batches import map_batches
from matinee.llm.encoding import SentencePieceCodec
from matinee.llm.workers import BroadcastModel
from tests.comparing import assert_rows_equal


def test_broadcast_model_serializes_class_that_workers_cannot_import(spark):
    class Doubler:
        def apply(self, numbers):
            return 2 * numbers.to_numpy()

    broadcast_model = BroadcastModel(spark, Doubler())

    def double_ids(batches):
        return (
            pa.record_batch({"id": broadcast_model.value.apply(batch["id"])})
            for batch in batches
        )

    assert_rows_equal(
        map_batches(spark.range(3), double_ids, "id bigint"), [(0,), (2,), (4,)]
    )
    assert broadcast_model.value is broadcast_model.value


def test_loading_new_model_frees_previous_model_caches(spark, model):
    broadcast_model = BroadcastModel(spark, "the next model")
    codec = SentencePieceCodec(model)
    codec.encode("Some words to remember.")
    codec_ref = weakref.ref(codec)
    del codec
    assert broadcast_model.value == "the next model" and codec_ref() is None
