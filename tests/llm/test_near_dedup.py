"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    meets_jaccard_threshold,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstream.llm.components import connected_components
from tillstream.llm.minhash import SimilarityConfig, compute_signatures
from tillstream.llm.near_dedup import find_near_duplicates
from tillstream.llm.shingles import compute_shingle_sets
from tillstream.llm.vectors import hash_words


def make_shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return set(map(frozenset, components.values()))


def by_hand(rows: list[tuple], width: int) -> list[tuple]:
    shingles = [make_shingles(row[1], width) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    expected = []
    for component in reference_components(
        range(len(rows)),
        (p for p in pairs if meets_jaccard_threshold(shingles[p[0]], shingles[p[1]])),
    ):
        representative = min(component, key=lambda i: (rows[i][0] is None, rows[i][0]))
        expected += [
            (
                rows[i][0],
                len(shingles[i]),
                rows[representative][0],
                i == representative,
                len(component),
            )
            for i in component
        ]
    return expected


def test_components_match_all_pairs_reference(spark):
    rng, texts = random.Random(1), []
    for copies, length in [(250, 90), (30, 40), (8, 12), (8, 3), *[(3, 60)] * 20]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(copies)
        ]
    # Add a transitive chain with disjoint endpoints, and unrelated texts that are mostly shared
    # boilerplate.
    chain = generate_words(rng, 400)
    boilerplate = generate_words(rng, 70)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 30)) for _ in range(120)]
    texts += [["hot", "Copy"]] * 200
    rng.shuffle(texts)
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]
    assert_rows_equal(
        find_near_duplicates(make_corpus_df(spark, rows), SimilarityConfig(words=4)),
        by_hand(rows, 4),
    )


def test_threshold_is_inclusive_and_pairs_match_independently_of_center(spark):
    common_words = [f"c{i}" for i in range(32)]

    def make_text(*prefixes: str) -> str:
        return " ".join(
            [*common_words, *(f"{prefix}{i}" for prefix in prefixes for i in range(5))]
        )

    # Docs 2 and 3 have Jaccard similarity 42/52 to each other but only 32/47 to the center, doc 1.
    rows = [
        (1, make_text()),
        (2, make_text("p", "q", "r")),
        (3, make_text("p", "q", "s")),
    ]
    rows += [(10 + i, make_text(f"a{i}-", f"b{i}-")) for i in range(20)]
    rows += [(4, "t u v w"), (5, "t u v w x"), (6, "k l m"), (7, "k l m n")]
    kept_by_id = dict(
        collect_sorted_rows(
            find_near_duplicates(make_corpus_df(spark, rows), SimilarityConfig(1)),
            "doc_id",
            "kept",
        )
    )
    assert [doc_id for doc_id, is_kept in kept_by_id.items() if not is_kept] == [3, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_hashes_are_equal_iff_words_are_equal():
    texts = [row[1] or "" for row in make_edge_case_rows()]
    texts += [
        " ".join(
            "y" * n + suffix for n in range(80) for suffix in ("a", "A", "b", "\x00")
        )
    ]
    hashes, counts = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(size):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + size))
        for pair in range(60)
        for start in (0, size // 3)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1), bins=240)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_connected_components_are_complete_with_few_edges_per_task(spark, workspace):
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1001 + n) for n in range(300)
    ]
    edges += [(-1, -2), (-2, -1), (-5, -5)]
    random.Random(2).shuffle(edges)
    edge_table = pa.table(dict(zip(["node", "other"], zip(*edges))))
    labels = dict(
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edge_table), workspace, task_edges=60
            )
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(Counter(labels.values()).values()) == sorted(map(len, expected))
    assert all(
        len({labels[node] for node in component} & component) == 1
        for component in expected
    )
