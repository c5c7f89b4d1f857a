"""Stages of the corpus pipeline hand documents to Python a few at a time."""

import pyarrow as pa

import corpus_pipeline


def test_stages_get_documents_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    stage = corpus_pipeline.in_small_batches(lambda spark, docs, data_dir: docs.mapInArrow(sizes, "n long"))
    try:
        got = [r.n for r in stage(spark, spark.range(0, 5000, 1, 1), "").collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(got) == 5000 and max(got) <= corpus_pipeline.DOCUMENTS_AT_ONCE
