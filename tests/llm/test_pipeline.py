"""Tests that each pipeline stage removes only the intended content and that JVM-only operators use no Python UDFs."""

import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.brute_force import EDGE_CASE_ROWS, collect_by_id, make_documents_df
from tests.support import collect_sorted_rows
from tiffin.llm import jobs
from tiffin.llm.corpus import read_table, resolve_tokenizer_path
from tiffin.llm.fingerprints import fingerprint_documents
from tiffin.session import map_concurrently
from tiffin.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_filter_redact_and_encode_expected_documents(spark, sample_dir):
    high_quality_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    high_quality_df = high_quality_df.where(
        "quality = 1 and n_chars between 1500 and 3000 and not text rlike '[0-9]'"
    )
    contaminated_df = jobs.benchmark_overlap(spark, sample_dir).where("contaminated")
    a, b, c = [
        text
        for (text,) in collect_sorted_rows(
            high_quality_df.join(contaminated_df, "doc_id", "left_anti"), "text"
        )
    ][::20][:3]
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # The spam text and the password are synthetic test data.
    texts = [
        a,
        a,
        f"{a} Thth.",
        "BUY!! NOW!! " * 90,
        f"{b} {benchmark_text}",
        f"{c} password=3f9a1c77e05b42d8aa",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, sample_dir), name)
        ids_per_stage.append(sorted(collect_by_id(docs, "doc_id")))
    assert ids_per_stage == [[0, 1, 2, 4, 5], [0, 4, 5], [0, 5], [0, 5], [0, 5]]
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    assert collect_by_id(docs, "piece_ids") == {
        0: reference_tokenizer.encode(a),
        5: reference_tokenizer.encode(f"{c} password=[SECRET]"),
    }


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    input_df = make_documents_df(
        spark, EDGE_CASE_ROWS, "selected", "kept", "term", "redacted", "row"
    )
    results = map_concurrently(
        lambda name: materialize(STAGES[name](spark, input_df, sample_dir), name),
        STAGES,
    )
    assert all(results[name].dtypes == input_df.dtypes for name in list(STAGES)[:-1])
    assert not {1, 2, 3} & collect_by_id(results.pop("quality"), "doc_id").keys()
    assert [result.count() for result in results.values()] == [
        len(EDGE_CASE_ROWS) - 1
    ] + [len(EDGE_CASE_ROWS)] * 3


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def fingerprints(spark, corpus_dir):
    return fingerprint_documents(read_table(spark, corpus_dir, "documents"))


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, fingerprints, jobs.benchmark_overlap, jobs.secrets]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, job, capsys):
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
