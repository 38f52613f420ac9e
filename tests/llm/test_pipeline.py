"""The corpus pipeline. The insults, the mail address and the benchmark item are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsieve.llm.queries import SURROGATE_SECRET_CONF, WORD_TOKENIZER
from cardsieve.sources.scratch import materialize
from tests.llm.samples import (
    make_corpus_df,
    reference_token_ids,
    make_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_toxic_text
from tests.rows import collect_by_key, make_df, session_settings, collect_tuples

BENCHMARK_ITEM = make_text("item", 25)
INJECTED_DOCS = {
    500: make_text(1, 60).upper().replace("É", "é"),
    501: f"{make_text(501, 40)} {BENCHMARK_ITEM} {make_text(502, 9)}",
    502: f"{make_text(503, 40)} ysa.tarn@post.example.org wrote to Anna Brinmore",
    503: None,
    504: "",
    505: make_text(505, 3000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: (
            make_toxic_text(doc_id, 60) if doc_id % 8 == 0 else make_text(doc_id, 60)
        )
        for doc_id in range(320)
    } | INJECTED_DOCS
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, list(texts.items())).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(280)],
        "doc_id bigint, toxic int",
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    make_df(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture
def secret(spark):
    with session_settings(spark, {SURROGATE_SECRET_CONF: "made up for the tests"}):
        yield


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs, sf_dir: stage(
            spark, stage_inputs.setdefault(name, docs), sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert all(
        df.dtypes == stage_inputs["toxicity"].dtypes for df in stage_inputs.values()
    )

    raw, non_toxic, deduplicated, decontaminated, pseudonymized = (
        collect_by_key(df, "doc_id") for df in stage_inputs.values()
    )
    assert set(raw) - set(non_toxic) == set(range(0, 320, 8))
    assert set(non_toxic) - set(deduplicated) == {500, 504}
    assert set(deduplicated) - set(decontaminated) == {501}
    assert set(pseudonymized) == set(decontaminated) and {
        doc_id for doc_id in pseudonymized if pseudonymized[doc_id] != raw[doc_id]
    } == {502}
    assert "tarn@" not in pseudonymized[502]["text"] and pseudonymized[502][
        "n_chars"
    ] == len(pseudonymized[502]["text"])
    assert [
        doc_id for (doc_id,) in collect_tuples(packed_df.filter("piece = 0"), "doc_id")
    ] == sorted(pseudonymized)
    assert {
        doc_id for (doc_id,) in collect_tuples(packed_df.filter("piece > 0"), "doc_id")
    } == {505}


def test_export_writes_cleaned_token_ids_and_skips_completed_stages(
    spark, folder, secret, tmp_path, monkeypatch, capsys
):
    outputs = corpus_pipeline.export(spark, folder, str(tmp_path))
    expected = []
    for doc_id, text in collect_tuples(outputs["pii"], "doc_id", "text"):
        token_ids = [*reference_token_ids(WORD_TOKENIZER, text), 0]
        expected += [
            (doc_id, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
    chunks = [
        (doc_id, chunk.tolist())
        for doc_ids, offsets, token_ids in collect_tuples(
            outputs["sequences"], "doc_ids", "offsets", "ids"
        )
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        )
    ]
    assert sorted(chunks) == sorted(expected)

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main(["--data", folder, "--out", str(tmp_path)])
    assert (
        "toxicity: 286 rows\nnear_duplicates: 284 rows\ndecontamination: 283 rows"
        in capsys.readouterr().out
    )


def test_export_requires_secret(spark, folder, tmp_path):
    with pytest.raises(ValueError, match=SURROGATE_SECRET_CONF):
        corpus_pipeline.export(spark, folder, str(tmp_path))


def test_export_rejects_incomplete_stage_output(spark, folder, secret, tmp_path):
    (tmp_path / "toxicity").mkdir()
    with pytest.raises(FileExistsError, match="toxicity"):
        corpus_pipeline.export(spark, folder, str(tmp_path))


def test_stages_handle_empty_input(spark, folder):
    empty_df = materialize(
        spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    )
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, folder).collect() == [], name


def test_stages_handle_null_ids_duplicates_and_long_text(spark, folder):
    long_text = f"{make_text('long', 60_000)} {BENCHMARK_ITEM} 10.200.3.44"
    rows = [
        (1, make_text(1, 60)),
        (1, make_text(1, 60)),
        (2, long_text),
        (None, make_text(3, 60)),
        (None, None),
    ]
    docs_df = materialize(with_conflicting_columns(make_corpus_df(spark, rows)))
    non_toxic_df, deduplicated_df, decontaminated_df, pseudonymized_df, packed_df = (
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert collect_tuples(non_toxic_df, "doc_id", "text") == rows
    assert collect_tuples(deduplicated_df, "doc_id", "text") == rows[1:]
    assert collect_tuples(decontaminated_df, "doc_id", "text") == rows[:2] + rows[3:]
    ((_, changed_text),) = set(
        collect_tuples(pseudonymized_df, "doc_id", "text")
    ) - set(rows)
    assert (
        pseudonymized_df.count() == len(rows) and changed_text[:-11] == long_text[:-11]
    )
    expected_token_count = sum(
        len(reference_token_ids(WORD_TOKENIZER, text)) + 1 for _, text in rows
    )
    assert (
        sum(length for (length,) in collect_tuples(packed_df, "length"))
        == expected_token_count
    )
