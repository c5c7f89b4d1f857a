"""The whole pipeline on a small corpus of made-up documents."""

import os

import numpy as np
from made_up import prose

import corpus_pipeline
from geomarts.llm.packing import TextIds


def test_only_good_distinct_clean_documents_are_packed(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    item = prose(900, 20)
    good = [prose(i, 60) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(good)] + [(100 + i, f"{prose(i + 200, 60)} horrid") for i in range(60)]  # rated toxic
    rows += [(200, good[0]), (201, good[1] + " more"), (202, f"{prose(500, 60)} {item}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i, _ in rows if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect()
    assert sorted({r.doc_id for r in packed}) == list(range(60))
    of = TextIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(packed[0].ids, "<u4")[:-1].tobytes() == of.of([good[0]])[0]
