"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size count score node kept digest row_no copies length text_key _word a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def meets_jaccard_threshold(left: set, right: set, percent: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words with a skewed distribution: a few are frequent and most are rare."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, ties, duplicate rows and ids."""
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    return [
        (9001, None, None, None),
        (9002, "", "xx", ""),
        (9003, " \t\n\v\f\r ", None, "odd"),
        (9004, "Twice the very same row", "xx", "odd"),
        (9004, "Twice the very same row", "xx", "odd"),
        (9005, "TWICE the very same row", "xx", None),
        (9006, "one id", None, "odd"),
        (9006, "with two texts", None, "odd"),
        (None, "a row without an id", "xx", "odd"),
        (None, "Twice the very same row", None, None),
        (9007, "École 😀 \x00 \x01 İß", None, "😀"),
        (9008, "école 😀 \x00 \x01 İß", None, "￿"),
        (9009, long_text, None, "odd"),
        (9010, long_text + " and more", None, "odd"),
        (-9011, "x" * 20_000, None, "odd"),
        (2**62, "12345 !?", None, "odd"),
    ]


def make_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows plus conflicting columns."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(make_arrow_table(rows)).select("*", *extra_columns)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
