"""Tests for normalising obfuscated spellings. All examples are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillstream.llm.spelling import SpellingNormalizer

respeller = SpellingNormalizer(["goose", "toast", "née"])


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ("a g00se!", "a goose!"),
        ("T0A$T and t*a*t", "toast and toast"),
        ("gooooose, nnnée", "goose   , née  "),
        ("to\u00adast", "toast "),
        ("**t0ast**", "toast    "),
    ],
)
def test_normalises_obfuscated_word_at_same_offset(written, read):
    assert respeller(written) == read


def test_leaves_other_words_numbers_and_codes_unchanged():
    texts = [
        "",
        "gose",
        "tooast",
        "70457",
        "g****",
        "g0se",
        "g00se9",
        "t0aster",
        "x" * 100_000,
    ]
    assert [*map(respeller, texts)] == texts


@given(st.text("gose0$* \nİ😀\u200b"))
def test_preserves_character_offsets(text):
    assert [*map(len, respeller(text).split("\n"))] == [*map(len, text.split("\n"))]
