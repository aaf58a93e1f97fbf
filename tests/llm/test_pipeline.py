"""The whole preparation of a corpus, and going on after a stop."""

import pytest

import corpus_pipeline
from hemoflow.llm.near_duplicates import similar_documents


def test_stages_take_effect_and_a_stopped_run_goes_on(spark, data_root, scratch, monkeypatch):
    path = str(data_root / "sf0.001")
    stages, ran = corpus_pipeline.STAGES, []

    def watched(name, stage, fails=False):
        def run(*args):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES",
                        [watched(n, s, fails=n == "decontamination") for n, s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, path, scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s) for n, s in stages])
    result = corpus_pipeline.run(spark, path, scratch)
    names = [n for n, _ in stages]
    assert ran == names[:3] + names[2:]

    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert result.columns[:len(docs.columns)] == docs.columns and "shard" in result.columns
    kept = result.select(docs.columns).distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    # what is left has no similar texts, and copies are at most two of each
    assert similar_documents(kept).where("n_links > 0 or copies > 1").count() == 0
    assert result.groupBy("doc_id").count().where("count > 2").count() == 0
