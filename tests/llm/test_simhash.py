"""Test SimHash against a reference implementation, and the Hamming index against brute force."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit, xxhash64

from tests.llm.made_up import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows_equal, evaluate_expression, collect_sorted_rows
from tillstream.llm.simhash import (
    HammingIndex,
    compute_fingerprints,
    find_hamming_pairs,
    with_neighbours,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def generate_clustered_fingerprints() -> list[int]:
    """Generate duplicates, near-duplicates and a large cluster that differs only in its low bits."""
    rng, fingerprints = random.Random(6), []
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(15):
            flipped_bits = rng.sample(range(64), rng.randrange(5))
            fingerprints.append(centre ^ sum(1 << bit for bit in flipped_bits))
    return [
        *map(signed, fingerprints),
        *(rng.getrandbits(11) for _ in range(200)),
        *[0] * 100,
    ]


def test_each_bit_is_weighted_majority_of_term_hashes(spark):
    term_pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+")
    term_counts = {
        row[:2]: Counter(term_pattern.findall((row[1] or "").lower()))
        for row in make_edge_case_rows()
    }
    vocabulary = sorted(set().union(*term_counts.values()))
    hashes = dict(
        zip(vocabulary, evaluate_expression(spark, vocabulary, "string", xxhash64))
    )

    def compute_reference_simhash(counts: Counter) -> int:
        weights = {
            t: round(256 * min(len(t), 12) * (1 + math.log(n)))
            for t, n in counts.items()
        }
        votes = [
            sum(w if hashes[t] >> bit & 1 else -w for t, w in weights.items())
            for bit in range(64)
        ]
        return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))

    expected = [
        (row[0], compute_reference_simhash(counts))
        for row, counts in term_counts.items()
    ]
    assert_rows_equal(
        compute_fingerprints(make_corpus_df(spark, make_edge_case_rows())), expected
    )


def test_edited_text_is_closer_than_unrelated_text_and_plan_has_no_python_udfs(
    spark, capsys
):
    rng = random.Random(7)
    original = generate_words(rng, 500)
    texts = [original, apply_random_edits(rng, original, 5), generate_words(rng, 500)]
    result_df = compute_fingerprints(
        make_corpus_df(spark, list(enumerate(map(" ".join, texts))))
    )
    result_df.explain()
    fingerprints = dict(collect_sorted_rows(result_df))
    assert (
        distance(fingerprints[0], fingerprints[1])
        < 8
        < 20
        < distance(fingerprints[0], fingerprints[2])
    )
    assert not re.search("Python|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    "tables", [HammingIndex(), HammingIndex(radius=4, blocks=5, lane_size=16)]
)
def test_index_finds_exactly_the_fingerprints_within_radius(spark, tables):
    fingerprints = generate_clustered_fingerprints()
    table = pa.table(
        {"doc_id": range(len(fingerprints) + 1), "fingerprint": [*fingerprints, None]}
    )
    df = spark.createDataFrame(table).withColumn("neighbours", lit("clashing"))

    pairs = [
        (a, b, distance(a, b))
        for a, b in itertools.combinations(sorted(set(fingerprints)), 2)
    ]
    assert_rows_equal(
        find_hamming_pairs(df, tables),
        [pair for pair in pairs if pair[2] <= tables.radius],
    )

    expected = [(len(fingerprints), None, None, None)]
    for doc_id, fingerprint in enumerate(fingerprints):
        matching_ids = [
            n
            for n, other in enumerate(fingerprints)
            if distance(fingerprint, other) <= tables.radius
        ]
        expected.append((doc_id, fingerprint, len(matching_ids) - 1, matching_ids[0]))
    assert_rows_equal(with_neighbours(df, tables), expected)


def test_empty_input_returns_no_rows(spark):
    assert with_neighbours(compute_fingerprints(make_corpus_df(spark, []))).count() == 0
