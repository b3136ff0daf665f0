"""Test end to end that all five pipeline stages are reflected in the packed output."""

import hashlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwise.runtime import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    corpus,
    generate_prose,
)
from tests.llm.test_packing import assert_best_fit, extract_placements, reference_chunks

BENCHMARK_ITEM = generate_prose(20, seed=50)
# Fake credential used only for testing.
SECRET = hashlib.sha1(b"made up").hexdigest()
INJECTED_ROWS = [
    (20, generate_prose(100, seed=20).upper()),
    (21, generate_prose(3000, seed=21)),
    (22, generate_prose(3000, seed=21) + " postscript"),
    (23, f"{generate_prose(60, seed=23)} {BENCHMARK_ITEM}"),
    (24, f'{generate_prose(60, seed=24)} token = "{SECRET}"'),
]


def write_inputs(spark, data_dir, rows) -> str:
    documents = corpus(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_ROWS)
    out_dir = f"{tmp_path}/out"
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, interrupt) for n, _ in stages[:2]] + stages[2:]
    )
    packed = corpus_pipeline.run(spark, data_dir, out_dir)

    filtered = [
        row
        for row in EDGE_CASE_ROWS + INJECTED_ROWS[1:]
        if len((row[1] or "").split()) >= 50
    ]
    deduplicated = set(filtered) - {INJECTED_ROWS[2]}
    decontaminated = deduplicated - {INJECTED_ROWS[3]}
    masked = [
        (doc_id, text.replace(SECRET, "[SECRET]")) for doc_id, text in decontaminated
    ]
    schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    for (name, _), rows in zip(
        stages, (filtered, deduplicated, decontaminated, masked)
    ):
        stage_output = spark.read.parquet(f"{out_dir}/{name}.parquet")
        assert stage_output.schema == schema
        assert count_row_occurrences(
            stage_output, "doc_id", "text", "n_chars"
        ) == Counter((*r, len(r[1])) for r in rows)
    chunk_counts = count_row_occurrences(
        packed, "doc_id", "piece", "start", "length", "ids"
    )
    assert chunk_counts == Counter(reference_chunks(masked, 2048))
    assert_best_fit(extract_placements(packed.collect()), 2048)
    expected_counts = [
        *map(
            len,
            (
                EDGE_CASE_ROWS + INJECTED_ROWS,
                filtered,
                deduplicated,
                decontaminated,
                masked,
            ),
        ),
        chunk_counts.total(),
    ]
    stage_counts = sorted(
        corpus_pipeline.stage_counts(spark, data_dir, out_dir).collect()
    )
    assert [(row.rows_in, row.rows_out) for row in stage_counts] == list(
        pairwise(expected_counts)
    )


def test_cli_prints_row_counts_per_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    corpus_pipeline.main(
        [write_inputs(spark, tmp_path, INJECTED_ROWS), f"{tmp_path}/out"]
    )
    assert "|1|quality_rules|5|4|" in capsys.readouterr().out.replace(" ", "")


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
