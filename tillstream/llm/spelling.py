"""Normalization of words whose spelling was obfuscated to evade a filter."""

import itertools
import string
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import regex

# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# The soft hyphen, and zero-width spaces and joiners.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"
_MASK = "*"

_TRANSLATION_TABLE = str.maketrans(
    _LEET_SUBSTITUTIONS | dict.fromkeys(_INVISIBLE_CHARS)
)
_WORD_CHARS_PATTERN = rf"[\p{{L}}\p{{M}}0-9@$*{_INVISIBLE_CHARS}]*"
_WORD_START = regex.compile(_WORD_CHARS_PATTERN, regex.REVERSE)
_WORD_END = regex.compile(_WORD_CHARS_PATTERN)
_MIN_LETTERS = 2


class SpellingNormalizer:
    """Restores lower-case ``words`` from obfuscated spellings like "w0rd", "wooord" and "w*rd".

    Only tokens with an obfuscation marker are checked, and the whole token must match. This avoids
    false positives on ordinary words, numbers and codes that resemble or contain a listed word.
    """

    def __init__(self, words: Iterable[str]):
        self._by_outline = {}
        self._by_shape = defaultdict(list)
        for word in sorted(words):
            self._by_outline.setdefault(_collapse_repeated_letters(word), word)
            self._by_shape[word[0], len(word)].append(word)
        self._signs = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        tripled_letters = (letter * 3 for letter in string.ascii_letters)
        for marker in [
            *_LEET_SUBSTITUTIONS,
            *_INVISIBLE_CHARS,
            _MASK,
            *tripled_letters,
        ]:
            self._signs.add_word(marker)
        self._signs.make_automaton()

    def __call__(self, text: str) -> str:
        """Return the text with obfuscated words restored, space-padded to preserve offsets."""
        parts, copied_until, end = [], 0, 0
        for position, _ in self._signs.iter(text):
            if position < end:
                continue
            start = _WORD_START.match(text, end, position).start()
            end = _WORD_END.match(text, position).end()
            word = self._restored(text[start:end])
            if word and len(word) <= end - start:
                parts += [text[copied_until:start], word.ljust(end - start)]
                copied_until = end
        return "".join([*parts, text[copied_until:]])

    def _restored(self, token: str) -> str | None:
        if sum(map(str.isalpha, token)) < _MIN_LETTERS:
            return None
        normalized = token.lower().translate(_TRANSLATION_TABLE)
        if _MASK in normalized:
            for word in self._by_shape.get((normalized[0], len(normalized)), ()):
                if all(
                    actual in (expected, _MASK)
                    for actual, expected in zip(normalized, word)
                ):
                    return word
        return self._by_outline.get(_collapse_repeated_letters(normalized.strip(_MASK)))


def _collapse_repeated_letters(word: str) -> str:
    """Collapse each run of a repeated letter to a single letter."""
    return "".join(letter for letter, _ in itertools.groupby(word))
