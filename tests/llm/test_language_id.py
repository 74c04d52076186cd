"""Test code lengths against a reference byte-level PPM coder, and accuracy on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import (
    make_corpus_df,
    make_edge_case_rows,
    generate_words,
    records,
)
from tests.support import evaluate_expression, collect_sorted_rows
from tillstream.llm.language_id import code_lengths, fit_languages, identify_languages

ORDER = 3
ALPHABETS = {"aa": "aaabcdeé", "bb": "abbbcdeß", "cc": "abcccdef"}


def generate_language_rows(seed: int, docs_per_lang: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = list(ALPHABETS) * docs_per_lang
    return [
        (i, " ".join(generate_words(rng, 40, ALPHABETS[lang])), lang)
        for i, lang in enumerate(langs)
    ]


def reference_code_length(training_texts: list[str], text: str) -> float:
    def iter_contexts_and_bytes(text: str):
        data = b"\n" * ORDER + text.encode()
        for pos in range(ORDER, len(data)):
            yield [data[pos - depth : pos] for depth in range(ORDER, -1, -1)], data[pos]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in iter_contexts_and_bytes(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def estimate_probability(contexts: list[bytes], byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, (context_counts[context] for context in contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(estimate_probability(*pair)) for pair in iter_contexts_and_bytes(text)
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "aa"),
        (901, "", "dd"),
        (902, "no label", None),
        (None, "no id", "ee"),
    ]
    return fit_languages(
        make_corpus_df(spark, generate_language_rows(1, 20) + invalid_rows), ORDER
    )


def test_code_lengths_match_reference_ppm_with_exclusion(spark, model):
    texts = ["", "a", "abc éß\n\nzz 😀", generate_language_rows(2, 1)[0][1]]
    lengths = evaluate_expression(
        spark, texts, "string", lambda text: code_lengths(spark, model, text)
    )
    assert list(model.trees) == list(ALPHABETS)
    for text, bits in zip(texts, lengths):
        training_sets = [
            [row[1] for row in generate_language_rows(1, 20) if row[2] == lang]
            for lang in ALPHABETS
        ]
        assert bits == pytest.approx(
            [reference_code_length(samples, text) for samples in training_sets],
            abs=1e-4,
        )


def test_code_length_covers_text_spanning_multiple_blocks(spark, model):
    texts = ["abc d" * repeats for repeats in (1, 2, 500_000)]
    single_bits, double_bits, long_bits = evaluate_expression(
        spark, texts, "string", lambda t: code_lengths(spark, model, t)[0]
    )
    assert long_bits == pytest.approx(
        single_bits + 499_999 * (double_bits - single_bits), rel=1e-12
    )


def test_identifies_language_of_held_out_texts(spark, model):
    predictions_df = identify_languages(
        make_corpus_df(spark, generate_language_rows(3, 30)), model, carry=["lang"]
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9
        for row in records(predictions_df)
    )


def test_text_without_letters_is_undetermined(spark, model):
    rows = records(
        identify_languages(make_corpus_df(spark, make_edge_case_rows()), model)
    )
    undetermined = {
        row["doc_id"]: row["score"] for row in rows if row["lang_pred"] == "und"
    }
    assert undetermined == dict.fromkeys([9001, 9002, 9003, 2**62], 0.0)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )


def test_breaks_ties_by_language_code(spark):
    docs_df = make_corpus_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = identify_languages(docs_df, fit_languages(docs_df))
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_languages(make_corpus_df(spark, []))
    assert identify_languages(make_corpus_df(spark, []), empty_model).count() == 0
    predictions_df = identify_languages(
        make_corpus_df(spark, [(1, "text")]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
