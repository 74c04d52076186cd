"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import make_corpus_df, make_edge_case_rows, records, split_words
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstream.llm.mixing import (
    Budget,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    systematic_sample,
)
from tillstream.streaming.runner import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
BUDGET = Budget(ratio=1.5, max_epochs=2)


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = ["hot"] * 600 + ["a", "b", "c"] * 100
    return make_edge_case_rows() + [
        (doc_id, "w " * int(rng.expovariate(0.01)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    weights = dict(
        collect_sorted_rows(
            assign_cyclic_weights(
                make_corpus_df(spark, make_edge_case_rows()), [3, 1, 2]
            )
        )
    )
    assert weights == {"": 3, "odd": 1, "￿": 2, "😀": 3, None: 1}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 130, None: 60, "empty": 0, "unlisted": 40}
    docs_df = make_corpus_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights_df = spark.sql(
        "FROM VALUES ('a', 3), ('b', 1), (NULL, 2), ('empty', 9) t(source, weight)"
    )
    plan_df = plan_mix(docs_df, weights_df, BUDGET, carry=["source"])
    # The budget is 360 words and "a" is capped at 20. The null source's share, two thirds of the
    # remainder, then exceeds its own cap of 120.
    expected = [
        ("a", 20.0),
        ("b", 220.0),
        (None, 120.0),
        ("empty", 0.0),
        ("unlisted", 0.0),
    ]
    assert_rows_equal(plan_df.select("source", "target"), expected)


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    docs_df = make_corpus_df(spark, generate_skewed_rows())
    weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
    plan_df = plan_mix(docs_df, weights_df, BUDGET, carry=["source", "text"])
    with configured(spark, NO_COALESCE_CONF):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(5), weights_df, BUDGET, carry=["source", "text"]
        )
        assert_rows_equal(repartitioned_plan_df, plan_df.toArrow())

    by_source = defaultdict(list)
    for row in records(plan_df):
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        by_source[row["source"], row["target"], row["source_size"]].append(row)
    assert sum(map(len, by_source.values())) == len(generate_skewed_rows())
    assert sum(key[1] for key in by_source) == pytest.approx(
        1.5 * sum(key[2] for key in by_source)
    )
    for (_, target, _), rows in by_source.items():
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_sample_counts_track_cumulative_expectation_across_partitions(spark, workspace):
    df = spark.range(2000).selectExpr("id", "'one' AS group", "id % 7 / 4 AS expected")
    with configured(spark, NO_COALESCE_CONF):
        sampled = records(
            systematic_sample(df, "group", ["id"], 1, workspace).orderBy("id")
        )
    cumulative_error, errors = 0, []
    for row in sampled:
        cumulative_error += row["copies"] - row["expected"]
        errors.append(cumulative_error)
    assert max(errors) - min(errors) < 1


def test_mixed_corpus_row_counts_match_plan(spark):
    docs_df = make_corpus_df(spark, generate_skewed_rows())
    weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
    planned_counts = Counter()
    for doc_id, copies in collect_sorted_rows(
        plan_mix(docs_df, weights_df, BUDGET), "doc_id", "copies"
    ):
        planned_counts[doc_id] += copies
    mixed_df = mix_sources(docs_df, weights_df, BUDGET)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == planned_counts
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).count() == 0
