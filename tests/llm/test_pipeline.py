"""Test the corpus pipeline on injected bad records and the built-in queries on sample data."""

from __future__ import annotations

import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Stopped, watch_writes
from tillroll.llm import queries
from tillroll.session import run_concurrently
from tillroll.sinks.runs import Run

BENCHMARK_PASSAGE = generate_text("benchmark", 30)
CLEAN_ROWS = [(i, generate_text(i, 200), "north", f"source{i % 4}") for i in range(80)]
# Injected bad records. The low-quality text and the token are synthetic test data.
INJECTED_BAD_ROWS = [
    (100, generate_text(100, 200).upper()),
    (101, generate_text(5, 200)),
    (102, f"{generate_text(102, 100)} {BENCHMARK_PASSAGE} {generate_text(-102, 100)}"),
    (
        103,
        f'{generate_text(103, 200)} token = "7c1e09b4d2a85f36e0b97d41c8a2f5630d9e4b17"',
    ),
]


def write_corpus(spark, data_dir: Path, rows) -> str:
    labels = [(row[0], 1, None) for row in rows[:60]] + [(None, 1, 0), (100, None, 0)]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_each_stage_and_resumes_after_failure(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path / "data", CLEAN_ROWS + INJECTED_BAD_ROWS + EDGE_CASE_ROWS
    )
    output_dir = str(tmp_path / "output")
    with watch_writes(stop_before="secret_scan"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with watch_writes() as written_paths:
        mix_rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    assert [path.name for path in written_paths] == ["secret_scan", "source_mix"]

    stage_dfs = [
        Run.latest(spark, output_dir).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == queries.read(spark, data_dir, "documents").schema
        for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, redacted = map(by_id, stage_dfs)
    assert not {100, 900, 901, 902} & filtered.keys()
    assert filtered.keys() - deduplicated.keys() == {101} and stage_dfs[
        1
    ].count() == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == {102}
    assert [
        doc_id for doc_id, row in decontaminated.items() if redacted[doc_id] != row
    ] == [103]
    assert redacted[103]["text"].endswith('token = "[REDACTED]"')
    assert redacted[103]["n_chars"] == len(redacted[103]["text"])
    assert redacted.keys() >= {*range(80), 905, 906, 909, None}
    assert all(row.text == redacted[row.doc_id]["text"] for row in mix_rows)
    assert sorted(row.position for row in mix_rows) == list(range(1, len(mix_rows) + 1))
    assert {row.epoch for row in mix_rows} == {1, 2, 3}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return each query's result joined to the source documents and their labels."""
    docs_pdf = queries.read(spark, sample_dir, "documents").toPandas()
    labeled_pdf = docs_pdf.merge(
        queries.read(spark, sample_dir, "labels").toPandas(), how="left"
    )

    def run_query(name: str):
        result_pdf = getattr(queries, name)(spark, sample_dir).toArrow().to_pandas()
        return labeled_pdf.merge(
            result_pdf, how="left", on="doc_id", suffixes=("", "_reported")
        )

    query_names = """license_scan hidden_markov_scores adaptive_quality_rules benchmark_contamination
    perplexity_quality source_mix secret_findings simhash_components language_predictions"""
    return run_concurrently(spark, run_query, query_names.split())


@pytest.mark.parametrize("name", ["adaptive_quality_rules", "perplexity_quality"])
def test_quality_predictions_match_labels(results, name):
    keep_rate = results[name].groupby("quality").kept.mean()
    assert keep_rate[1] > 0.95 and keep_rate[0] < 0.15


def test_models_generalize_to_held_out_documents(results):
    scores = results["hidden_markov_scores"]
    languages = results["language_predictions"]
    checksums = scores.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    assert scores.held_out.equals(checksums % 7 == 2)
    assert languages.held_out.equals(checksums % 4 == 2)
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9
    assert (languages.lang == languages.lang_pred)[languages.held_out].mean() > 0.98


def test_scans_match_substring_search_for_injected_strings(spark, sample_dir, results):
    licenses = results["license_scan"]
    secrets = results["secret_findings"]
    assert licenses.license.notna().equals(
        licenses.text.str.contains("icense|rights reserved")
    )
    assert set(secrets.doc_id[secrets.is_secret.eq(True)]) == set(
        secrets.doc_id[secrets.text.str.contains("token = |password=|AKIA")]
    )
    passages = [
        row.text for row in queries.read(spark, sample_dir, "benchmark").collect()
    ]
    report = results["benchmark_contamination"]
    assert report.contaminated.equals(
        report.text.map(lambda text: any(p in text for p in passages))
    )


def test_duplicates_share_component_and_source_mix_fills_budget(results):
    components = results["simhash_components"]
    mix = results["source_mix"]
    assert components.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (components.groupby("text").component_id.nunique() == 1).all()
    assert 0 <= mix["size"].sum() - mix.taken.sum() < mix["size"].max()


def test_builds_one_chat_example_per_conversation(spark, sample_dir):
    expected_df = (
        queries.read(spark, sample_dir, "conversations").select("conv_id").distinct()
    )
    actual_df = queries.build_chat_examples(spark, sample_dir).select("conv_id")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
