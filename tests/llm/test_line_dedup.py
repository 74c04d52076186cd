"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tests.llm.made_up import (
    meets_jaccard_threshold,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, get_selected_cases, side_by_side
from tillstream.llm.line_dedup import dedup_lines


def generate_rows() -> list[tuple]:
    rng, lines = random.Random(3), [[]] * 20
    for copies, length in [
        (300, 14),
        (40, 4),
        (15, 230),
        (15, 480),
        (6, 1500),
        *[(4, 25)] * 30,
    ]:
        original = generate_words(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, length // 3))
            for _ in range(copies)
        ]
    lines += [generate_words(rng, rng.randint(1, 8), "ab") for _ in range(300)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 5])) for i in range(0, len(lines), 5)
    ]
    return make_edge_case_rows() + list(enumerate(texts))


def by_hand(rows: list[tuple], percent: int) -> list[tuple]:
    results, seen_token_sets = {}, []
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        lines, removed = text.split("\n") if text else [], []
        for line_no, line in enumerate(lines):
            tokens = set(split_words(line))
            if any(
                meets_jaccard_threshold(tokens, other, percent)
                for other in seen_token_sets
            ):
                removed.append(line_no)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            tuple(removed),
        )
    return [results[row[:2]] for row in rows]


ROWS = generate_rows()
CASES = {
    "usual": (ROWS, 80, 4096),
    "lists split over many tiles": (ROWS, 80, 8),
    "low threshold": (ROWS, 45, 64),
    "no rows": ([], 80, 4096),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def run_case(case: str):
        rows, percent, tile_size = CASES[case]
        return dedup_lines(
            make_corpus_df(spark.newSession(), rows), percent, tile_size
        ).toArrow()

    with side_by_side(run_case, get_selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_removed_lines_match_reference(outcomes, case):
    rows, percent, _ = CASES[case]
    expected = by_hand(rows, percent)
    assert_rows_equal(outcomes[case].result(), expected)


def test_reference_drops_duplicates_of_removed_lines_and_keeps_blank_lines():
    rows = [(2, "a b c d e f\n\n\nx"), (1, "A b c d\na b c d e")]
    assert by_hand(rows, 80) == [(2, "\n\nx", 4, (0,)), (1, "A b c d", 2, (1,))]
