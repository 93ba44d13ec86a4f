from unittest import mock

import pyarrow as pa

import corpus_pipeline
from bylines.llm.batches import small_batches, split_text_batches
from tests.support.settings import changed_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batch_size_is_restored_only_after_last_overlapping_context_exits(spark):
    original = spark.conf.get(MAX_BATCH_BYTES_KEY)
    first = small_batches(spark)
    second = small_batches(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) != original
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original


def test_releases_unused_memory_before_and_after_splitting_batches():
    with mock.patch.object(pa, "system_memory_pool") as pool:
        batches = list(split_text_batches([pa.record_batch({"text": ["one", None]})]))
    assert [batch["text"].to_pylist() for batch in batches] == [["one", ""]]
    assert pool().release_unused.call_count == 2


def test_pipeline_stage_is_evaluated_in_small_batches(spark):
    def iter_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_batch_sizes(docs):
        return docs.mapInArrow(iter_batch_sizes, "size long")

    docs = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat(id || ' ', 30000) AS text"
    )
    with changed_settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        with mock.patch.object(
            corpus_pipeline, "drop_near_duplicates", measure_batch_sizes
        ):
            result = corpus_pipeline.remove_near_duplicates(spark, docs, "")
        assert max(size for (size,) in result.collect()) < 5 * 2**20
