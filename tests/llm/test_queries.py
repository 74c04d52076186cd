"""Tests for the predefined queries and the corpus pipeline on stored tables."""

import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    make_corpus_df,
    make_edge_case_rows,
    generate_words,
    make_arrow_table,
)
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    collect_sorted_rows,
    get_selected_cases,
    side_by_side,
)
from tillstream.llm import queries, queries_sql
from tillstream.llm.__main__ import main

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

REFERENCE_SQL = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP,
    queries.near_dedup: queries_sql.NEAR_DEDUP,
    queries.line_dedup: queries_sql.LINE_DEDUP,
}
# Prediction column, ground-truth SQL, holdout split (divisor, remainder), minimum holdout accuracy.
MODEL_CASES = {
    queries.toxicity: ("predicted", "SELECT doc_id, toxic FROM labels", (5, 0), 0.95),
    queries.quality: ("predicted", "SELECT doc_id, quality FROM labels", (3, 1), 0.95),
    queries.language_id: (
        "lang_pred",
        "SELECT doc_id, lang FROM documents",
        (4, 2),
        0.99,
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, stored_feeds):
    def run_query(query):
        return query(spark.newSession(), stored_feeds).toArrow()

    with side_by_side(run_query, get_selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", [corpus_pipeline.run])
def test_pipeline_packs_documents_once_or_twice_with_valid_checksums(outcomes, case):
    segments = outcomes[case].result().to_pylist()
    copy_counts = Counter(
        segment["doc_id"] for segment in segments if segment["start"] == 0
    )
    assert set(copy_counts.values()) == {1, 2}
    assert all(
        zlib.crc32(segment["ids"]) == segment["ids_crc32"] for segment in segments
    )


@pytest.mark.parametrize("case", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, stored_feeds, case):
    expected = query_duckdb(stored_feeds, REFERENCE_SQL[case])
    assert_rows_equal(outcomes[case].result(), expected)


@pytest.mark.parametrize("case", MODEL_CASES)
def test_classifier_meets_minimum_holdout_accuracy(outcomes, stored_feeds, case):
    column, sql, (divisor, remainder), min_accuracy = MODEL_CASES[case]
    labels = dict(collect_sorted_rows(query_duckdb(stored_feeds, sql)))
    rows = collect_sorted_rows(outcomes[case].result(), "doc_id", "held_out", column)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % divisor == remainder)
        for doc_id, held_out, _ in rows
    )
    correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, prediction in rows
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= min_accuracy * len(correct) > 0


@pytest.mark.parametrize(
    "case", [queries.license_scan, queries.source_mix, queries.packing]
)
def test_query_covers_every_document(outcomes, stored_feeds, case):
    expected = collect_sorted_rows(
        query_duckdb(stored_feeds, "SELECT doc_id FROM documents")
    )
    assert set(collect_sorted_rows(outcomes[case].result(), "doc_id")) == set(expected)


def test_cli_writes_query_result(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(1, "a b"), (2, "B, a!"), (3, "c")]),
        tmp_path / "documents.parquet",
    )
    main(["fingerprint", f"--data={tmp_path}", f"--output={tmp_path / 'result'}"])
    output_table = pq.read_table(tmp_path / "result")
    assert collect_sorted_rows(output_table, "doc_id", "neighbours") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_each_stage_drops_only_expected_rows(spark, tmp_path, workspace):
    text = " ".join(generate_words(random.Random(10), 200))
    rows = make_edge_case_rows() + [
        (1, "You are an idiot."),
        (2, text),
        (3, text.upper()),
        (4, text + " x"),
    ]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [2], "toxic": [0]}), tmp_path / "labels.parquet")

    documents_df, id_counts = make_corpus_df(spark, rows), [
        Counter(row[0] for row in rows)
    ]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, documents_df = documents_df.columns, workspace.stage(
            stage(spark, documents_df, str(tmp_path))
        )
        assert documents_df.columns == columns
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id"))
        )
    assert id_counts[0] - id_counts[1] == {1: 1}
    assert id_counts[1] - id_counts[2] == {2: 1, 9001: 1, 9004: 2, None: 1}
    assert id_counts[2] - id_counts[3] == {4: 1, 9010: 1}
    assert (
        id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[4].total() > id_counts[3].total()
    )
    first_segments_df = corpus_pipeline.pack(spark, documents_df, str(tmp_path)).filter(
        "start = 0"
    )
    assert (
        Counter(
            doc_id for (doc_id,) in collect_sorted_rows(first_segments_df, "doc_id")
        )
        == id_counts[4]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(make_arrow_table([]), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "toxic": [0]})[:0], tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
