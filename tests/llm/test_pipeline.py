"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline

from .conftest import prose


def test_stages_take_effect(spark, tmp_path):
    junk = "$$# " * 5
    rows = [(k, prose(k, 100)) for k in range(40)] + [(100 + k, junk + prose(k, 5)) for k in range(5)]
    rows += [(200, prose(3, 100)), (201, prose(60, 50) + ' token = "0123456789abcdef0123"'), (None, prose(70, 100)), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    folder = str(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    documents.selectExpr("doc_id", "int(doc_id not between 100 and 110) as quality", "0 as toxic").where("doc_id is not null").write.parquet(
        f"{folder}/labels.parquet"
    )
    kept = documents.where("text is not null")
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
        results.append({r.doc_id: r.text for r in kept.collect()})
    good, single, _, masked = results
    assert set(good) == {*range(40), 200, 201, None}
    assert set(single) == set(good) - {200}
    assert masked[201].endswith(' [SECRET]"') and masked[5] == prose(5, 100)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(single)


def test_stages_take_odd_and_empty_documents(spark, odd_documents, no_documents, tmp_path):
    folder = str(tmp_path)
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    odd_documents.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    for documents in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, documents, folder).columns == documents.columns
            stage(spark, documents, folder).count()
