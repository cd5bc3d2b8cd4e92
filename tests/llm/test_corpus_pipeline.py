"""Per-stage and end-to-end pipeline tests. The junk texts and email addresses are synthetic."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, prose, table, write_tables

LOW_QUALITY_TEXTS = [prose(n).upper().replace(" ", "$$$ ") for n in range(100, 140)]
CLEAN_TEXTS = [prose(n) for n in range(100)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    injected_texts = [
        CLEAN_TEXTS[0],
        edited(CLEAN_TEXTS[1], 0),
        f"{prose(200)} jo@mail.example",
    ]
    texts = CLEAN_TEXTS + LOW_QUALITY_TEXTS + injected_texts
    sources = ["large"] * (len(texts) - 1) + ["small"]
    labels = pa.table(
        {
            "doc_id": range(140),
            "quality": [1] * len(CLEAN_TEXTS) + [0] * len(LOW_QUALITY_TEXTS),
        }
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        corpus_dir, documents=table(texts, source=sources), labels=labels
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir, store):
    encoded = corpus_pipeline.run(spark, data_dir, store)
    outputs = (
        spark.read.parquet(f"{store}/{name}/*") for name, _ in corpus_pipeline.STAGES
    )
    filtered, deduplicated, masked, mixed, _ = outputs

    assert values(filtered, "doc_id") == [*range(100), 140, 141, 142]
    assert values(deduplicated, "doc_id") == [*range(100), 142]
    texts = dict(enumerate(CLEAN_TEXTS)) | {142: f"{prose(200)} [EMAIL]"}
    assert values(masked, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in texts.items()
    ]
    # The small source supplies 122 words of the 4849-word budget; the large one fills the rest.
    assert Counter(values(mixed, "source")) == {"small": 2, "large": 79}
    assert values(encoded, "doc_id", "decoded_sha256") == [
        (n, hashlib.sha256(texts[n].encode()).hexdigest())
        for n in values(mixed, "doc_id")
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, store, monkeypatch, capsys
):
    started_stages = []

    def run_first_stage(_, docs, __):
        started_stages.append("first")
        return docs.filter("doc_id < 3")

    def run_second_stage(_, docs, __):
        started_stages.append("second")
        text = (
            raise_error("killed by the test")
            if len(started_stages) == 2
            else lit("done")
        )
        return docs.withColumn("text", text.cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(Exception, match="killed by the test"):
        corpus_pipeline.main([data_dir, store])
    corpus_pipeline.main([data_dir, store])

    result = spark.read.parquet(capsys.readouterr().out.splitlines()[-1])
    assert values(result, "doc_id", "text") == [(n, "done") for n in range(3)]
    assert started_stages == ["first", "second", "second"]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, documents, data_dir, name):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1)]
    ids = [*range(1000, 1000 + len(EDGE_CASE_TEXTS)), None, None]
    nulls = [None] * len(texts)
    sources = ["library" if text == EDGE_CASE_TEXTS[-1] else None for text in texts]
    docs = documents(texts, clashing=True, doc_id=ids, lang=nulls, source=sources)
    result = apply_stage(spark, docs, data_dir)

    expected = {
        "quality_classifier": ids[2:],
        "jaccard_join": ids[:-1],
        # The short texts are still under budget after two epochs, so the long text fills the rest.
        "source_mixing": ids
        + [n for n, text in zip(ids, texts) if text != EDGE_CASE_TEXTS[-1]],
    }
    assert Counter(values(result, "doc_id")) == Counter(expected.get(name, ids))
    if name != "byte_pair_encoding":
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )
    assert apply_stage(spark, documents([]), data_dir).isEmpty()
