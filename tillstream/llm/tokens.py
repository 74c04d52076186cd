"""Tokenization with a ``tokenizers`` file. Token ids are encoded as little-endian uint32."""

import itertools
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tillstream.llm.vectors import to_list_array, offsets, concat_ranges, make_text_udf

ID_BYTES = 4

_ID_TYPE = "<u4"
_REMEMBERED_WORDS = 800_000
_REMEMBERED_BYTES = 40
_WORDS_PER_CALL = 200
_MARKER = "\x01"
_PROBE = f"  It's 12,\t(naïve)\r\n{_MARKER} words.\v\fÜber  "


def tokenize_to_chunks(
    spark: SparkSession,
    text: Column,
    tokenizer_file: str,
    end_id: int,
    chunk_tokens: int,
) -> Column:
    """Tokenize a non-null text, append ``end_id`` and split into binary chunks of ``chunk_tokens``.

    The tokenizer is loaded on the driver and broadcast to the executors. If it discards
    whitespace, texts are encoded word by word and each worker caches the ids of words it has seen.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A Python worker keeps its copy of a broadcast value, so the cache persists across tasks.
    cache = _create_word_cache() if _supports_word_level_encoding(tokenizer) else None
    broadcast_state = spark.sparkContext.broadcast((tokenizer, cache))
    end_bytes = np.array([end_id], _ID_TYPE).tobytes()

    def tokenize(texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_tokenizer, worker_cache = broadcast_state.value
        if worker_cache is None:
            ids = pa.array(
                _encode_batch(worker_tokenizer, texts.to_pylist()), pa.binary()
            )
        else:
            ids = _encode_by_word(worker_tokenizer, worker_cache, texts)
        return _split_into_chunks(
            pc.binary_join_element_wise(ids, end_bytes, b""), chunk_tokens * ID_BYTES
        )

    return make_text_udf(tokenize, "array<binary>", 2 << 20)(make_valid_utf8(text))


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    text_ids, marker_ids, *word_ids = _encode_batch(
        tokenizer, [_PROBE, _MARKER, "", *_PROBE.split()]
    )
    return len(marker_ids) == ID_BYTES and text_ids == b"".join(word_ids)


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, _ID_TYPE).tobytes() for encoding in encodings]


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Like ``_encode_batch``, but cheaper: encode a single text with a marker after each word."""
    (encoded,) = _encode_batch(tokenizer, [f" {_MARKER} ".join([*words, ""])])
    ids = np.frombuffer(encoded, _ID_TYPE)
    marker_offsets = (np.flatnonzero(ids == ids[-1]) * ID_BYTES).tolist()
    if len(marker_offsets) != len(words):
        return _encode_batch(tokenizer, words)
    return [
        encoded[prev + ID_BYTES : end]
        for prev, end in itertools.pairwise([-ID_BYTES, *marker_offsets])
    ]


def _create_word_cache() -> SimpleNamespace:
    """Create an empty cache of ``words`` and ``ids`` arrays. A dict would use 5x the memory."""
    return SimpleNamespace(
        words=pa.array([], pa.string()), ids=pa.array([], pa.binary())
    )


def _encode_with_cache(
    tokenizer: Tokenizer, cache: SimpleNamespace, words: pa.Array
) -> pa.Array:
    """Return each word's ids, encoding cache misses and caching short ones up to the size limit."""
    positions = pc.index_in(cache.words, words)
    hit_indices = positions.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_words = words.take(miss_indices)
    batches = itertools.batched(
        new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
    )
    encoded = [
        ids for batch in batches for ids in _encode_concatenated(tokenizer, list(batch))
    ]
    new_ids = pa.array(encoded, pa.binary())
    ids = pa.concat_arrays([cache.ids.filter(positions.is_valid()), new_ids])
    if free_slots := _REMEMBERED_WORDS - len(cache.words):
        is_short = pc.less_equal(pc.binary_length(new_words), _REMEMBERED_BYTES)
        cache.words = pa.concat_arrays(
            [cache.words, new_words.filter(is_short)[:free_slots]]
        )
        cache.ids = pa.concat_arrays([cache.ids, new_ids.filter(is_short)[:free_slots]])
    return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _encode_by_word(
    tokenizer: Tokenizer, cache: SimpleNamespace, texts: pa.Array
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    word_ids = _encode_with_cache(tokenizer, cache, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, word_ids), b"")


def _split_into_chunks(values: pa.Array, chunk_bytes: int) -> pa.Array:
    """Split non-empty binary values into chunks without copying them."""
    sizes = pc.binary_length(values).to_numpy()
    bounds = offsets(sizes)
    counts = -(-sizes // chunk_bytes)
    starts = (
        np.repeat(bounds[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * chunk_bytes
    )
    chunk_offsets = pa.py_buffer(np.append(starts, bounds[-1]).astype(np.int32))
    chunks = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, chunk_offsets, values.buffers()[2]]
    )
    return to_list_array(chunks, counts)
