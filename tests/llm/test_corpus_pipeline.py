"""The whole corpus pipeline over the smallest tables."""

import os
import re

import corpus_pipeline


def test_pipeline_packs_each_remaining_text_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert 0 < len(kept) < len(texts)
    normal = [re.sub("[\x20\x09-\x0D]+", " ", texts[i] or "") for i in kept]
    assert len(set(normal)) == len(normal)
    for i in kept:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i)
        assert own[0][0] == 0 and own[-1][0] + own[-1][1] == own[0][2]
        assert all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:]))
