"""Test the limits that bound Python worker memory usage."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tests.llm.made_up import generate_words
from tillstream.llm import tokens
from tillstream.llm.corpus import working_on
from tillstream.llm.queries import TOKENIZER_FILE


def test_caps_arrow_batch_size_and_restores_config(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")
    original_value = spark.conf.get(conf_key)
    with working_on(texts_df):
        assert texts_df.select(F.max(batch_bytes("text"))).first()[0] < 5 << 20
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_token_ids_are_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    rng = random.Random(12)
    cache = tokens._create_word_cache()
    for _ in range(6):
        texts = ["", "é" * 50, " ".join(generate_words(rng, 150))]
        for batch in [texts, texts[:1], texts]:
            token_ids = tokens._encode_by_word(tokenizer, cache, pa.array(batch))
            assert token_ids.to_pylist() == tokens._encode_batch(tokenizer, batch)
    assert len(cache.words) == len(cache.ids) == 300
