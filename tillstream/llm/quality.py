"""Score text quality by comparing compression with dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when, xxhash64

from tillstream.llm.corpus import PassthroughColumns, carried, text_or_empty, working_on
from tillstream.llm.training import (
    NUM_FOLDS,
    Logistic,
    SampleLimits,
    sample_labelled_documents,
)
from tillstream.llm.vectors import make_text_udf

# Compress in blocks, or long texts would mostly back-reference themselves instead of the dictionary.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Texts of about this size or smaller barely compress, so their margin is unreliable.
_SHORT_TEXT_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries trained on ``bad`` and ``good`` text. An untrained model scores 0.5."""

    bad: bytes = b""
    good: bytes = b""
    calibration: Logistic = Logistic(0.0, (50.0, 0.0))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 64 << 10,
    sample_limits: SampleLimits = SampleLimits(rows=6_000, text_bytes=16 << 20),
) -> QualityModel:
    """Fit a quality model on a bounded sample of documents whose ``doc_id`` has a ``label`` (1 = good).

    A text compresses unrealistically well with a dictionary trained on it, so the score is
    calibrated on out-of-fold margins to avoid leakage. Returns the untrained model if either class
    has no examples.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    with working_on(documents) as workspace:
        sample = sample_labelled_documents(documents, labels, sample_limits, workspace)
        hashed_sample = sample.select(
            xxhash64("text"), "label", "fold", col("text").cast("binary")
        )
        examples = sorted(hashed_sample.collect())

        def train_excluding_fold(fold: int | None) -> QualityModel:
            bad_texts, good_texts = (
                [
                    bytes(row.text)
                    for row in examples
                    if row.label == label and row.fold != fold
                ]
                for label in (0, 1)
            )
            # Use equal dictionary sizes, or the larger one would compress any text better.
            size = min(
                dictionary_bytes,
                sum(map(len, bad_texts)) // 4,
                sum(map(len, good_texts)) // 4,
            )
            return QualityModel(
                _train_dictionary(bad_texts, size), _train_dictionary(good_texts, size)
            )

        model = train_excluding_fold(None)
        if not model.good:
            return model
        folds = (
            sample.filter(col("fold") == fold).withColumn(
                "margin", compression_margin(col("text"), train_excluding_fold(fold))
            )
            for fold in range(NUM_FOLDS)
        )
        out_of_fold_margins = reduce(DataFrame.union, folds)
        calibration = model.calibration.refitted(
            out_of_fold_margins, _feature_columns(), pull=1e-4
        )
    return QualityModel(model.bad, model.good, calibration)


def score_quality(
    documents: DataFrame, model: QualityModel, carry: PassthroughColumns = ()
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of being good) and ``margin`` for each input row.

    As a text gets shorter, its score tends towards that of the shortest labelled texts, regardless
    of margin. Null or empty text has no training value and gets margin 0 and score 0. The score
    depends only on the text, so duplicate rows score the same. No shuffle is needed, and
    ``documents`` may be a streaming DataFrame.
    """
    texts = documents.select(carried(carry), text_or_empty().alias("text"))
    margins = texts.withColumn("margin", compression_margin(col("text"), model))
    score = when(col("text") == "", 0.0).otherwise(
        model.calibration.probability(_feature_columns())
    )
    return margins.select("row.*", score.alias("score"), "margin")


def compression_margin(text: Column, model: QualityModel) -> Column:
    """Return the bytes saved by the good dictionary over the bad one, normalized by text length."""
    margin_fn = partial(_compute_margins, dictionaries=(model.bad, model.good))
    return make_text_udf(margin_fn, "double", 8 << 20)(text.cast("binary"))


def _feature_columns() -> list[Column]:
    return [
        col("margin"),
        _SHORT_TEXT_BYTES / (octet_length("text") + _SHORT_TEXT_BYTES),
    ]


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = list(
        dict.fromkeys(block for text in texts for block in _split_into_blocks(text))
    )
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to a raw content dictionary.
        return b"".join(blocks)[:size]


def _compute_margins(texts: pa.Array, dictionaries: Sequence[bytes]) -> pa.Array:
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]

    def compute_margin(text: bytes) -> float:
        blocks = _split_into_blocks(text)
        bad_size, good_size = (
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        )
        return (bad_size - good_size) / (len(text) + _SHORT_TEXT_BYTES)

    return pa.array(
        map(compute_margin, texts.to_pylist()), pa.float64(), size=len(texts)
    )
