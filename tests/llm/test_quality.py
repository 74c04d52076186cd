"""Tests for quality scoring on unseen texts and for size-limited training samples."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import (
    make_corpus_df,
    make_edge_case_rows,
    generate_words,
    records,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.training import Logistic, SampleLimits, sample_labelled_documents

VOCABULARY = generate_words(random.Random(9), 300)


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate plain-text rows, corrupting every third one with symbols or repeated words."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = rng.choices(VOCABULARY, k=rng.randint(40, 400))
        if doc_id % 6 == 0:
            words = [word + rng.choice(["###", " |", "$$$"]) for word in words]
        elif doc_id % 6 == 3:
            words = [word.upper() for word in words[:20] for _ in range(9)]
        rows.append((doc_id, " ".join(words)))
    return rows


def make_labels(documents_df):
    return documents_df.select("doc_id", (col("doc_id") % 3 != 0).alias("label"))


@pytest.fixture(scope="module")
def model(spark):
    documents_df = make_corpus_df(
        spark,
        generate_labelled_rows(1, 300) + [(301, None), (302, ""), (None, "no id")],
    )
    return fit_quality(documents_df, make_labels(documents_df))


def test_classifies_unseen_texts(spark, model):
    scores = collect_sorted_rows(
        score_quality(make_corpus_df(spark, generate_labelled_rows(2, 150)), model),
        "doc_id",
        "score",
    )
    assert sum((score >= 0.5) == (doc_id % 3 != 0) for doc_id, score in scores) >= 147


def test_corrupted_text_with_clean_prefix_scores_low(spark, model):
    texts = dict(generate_labelled_rows(3, 120))
    corrupted_text = " ".join(
        [texts[1], *(texts[doc_id] for doc_id in range(0, 120, 6))]
    )
    scores = dict(
        collect_sorted_rows(
            score_quality(
                make_corpus_df(spark, [(1, texts[1]), (2, corrupted_text)]), model
            ),
            0,
            1,
        )
    )
    assert scores[2] < 0.5 < scores[1]


def test_scores_every_edge_case_row(spark, model):
    rows = records(score_quality(make_corpus_df(spark, make_edge_case_rows()), model))
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["score"] for row in rows if row["doc_id"] in (9001, 9002)] == [0.0, 0.0]
    assert score_quality(make_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "only good text")], [(1, "a good text"), (3, "$$ ##")]]
)
def test_fit_returns_model_with_insufficient_training_data(spark, rows):
    model = fit_quality(
        make_corpus_df(spark, rows), make_labels(make_corpus_df(spark, rows))
    )
    ((score,),) = collect_sorted_rows(
        score_quality(make_corpus_df(spark, [(1, "any text")]), model), "score"
    )
    assert score == pytest.approx(0.5) if len(rows) < 2 else 0 <= score <= 1


def test_sample_respects_limits_and_is_independent_of_partitioning(spark, workspace):
    documents_df = make_corpus_df(
        spark, [(n, "x" * (10 if n % 3 else 100)) for n in range(3000)]
    )
    limits = SampleLimits(rows=100, text_bytes=4000)
    sample_df = sample_labelled_documents(
        documents_df, make_labels(documents_df), limits, workspace
    )
    assert Counter(collect_sorted_rows(sample_df, "label", "weight")) == {
        (True, 40.0): 50,
        (False, 50.0): 20,
    }
    repartitioned_df = documents_df.repartition(3)
    assert_rows_equal(
        sample_labelled_documents(
            repartitioned_df, make_labels(repartitioned_df), limits, workspace
        ),
        sample_df.toArrow(),
    )


def test_calibration_recovers_class_proportions_of_weighted_sample(spark):
    sample_df = spark.sql(
        "FROM VALUES (0, 9, 0), (1, 1, 0), (0, 1, 1), (1, 3, 1) t(label, weight, x)"
    )
    fitted = Logistic(0.0, (30.0,)).refitted(sample_df, [col("x")], pull=1e-9)
    probabilities = dict(
        collect_sorted_rows(sample_df.select("x", fitted.probability([col("x")])))
    )
    assert probabilities == pytest.approx({0: 0.1, 1: 0.75}, abs=1e-4)
