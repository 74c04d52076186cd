"""Test that operators with a shuffle return the same result when their stages are retried."""

import os
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    make_arrow_table,
)
from tests.outages import losing_shuffle_outputs
from tests.support import assert_rows_equal, get_selected_cases, side_by_side
from tillstream.llm import queries

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

RUNS = [
    queries.exact_dedup,
    queries.near_dedup,
    queries.line_dedup,
    queries.fingerprint,
    queries.source_mix,
    queries.packing,
]


@pytest.fixture(scope="module")
def families(tmp_path_factory):
    """Write synthetic clusters of exact and near-duplicates across several Parquet files."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("families")
    originals = [generate_words(rng, rng.randint(20, 200)) for _ in range(60)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(600)
    ]
    rows = make_edge_case_rows() + [
        (i, " ".join(words), "xx", "abc"[i % 3]) for i, words in enumerate(texts)
    ]
    (table_dir := data_dir / "documents.parquet").mkdir()
    for part in range(4):
        pq.write_table(make_arrow_table(rows[part::4]), table_dir / f"{part}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, families):
    def run_query(query):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.shuffle.partitions", 3)
        return query(session, families).toArrow()

    def run_selected_queries():
        with side_by_side(run_query, get_selected_cases(request)) as futures:
            return {case: future.result() for case, future in futures.items()}

    baseline = run_selected_queries()
    with losing_shuffle_outputs(spark):
        return baseline, run_selected_queries()


@pytest.mark.parametrize("case", RUNS)
def test_results_are_unchanged_after_shuffle_output_loss(outcomes, case):
    baseline, retried = outcomes
    assert_rows_equal(retried[case], baseline[case])
