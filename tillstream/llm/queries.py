"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for the classifiers,
``labels.parquet`` (doc_id, quality, toxic). Classifiers hold a fixed fraction of ids out of
training so that their accuracy can be evaluated from the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillstream.llm.corpus import lower_ascii, text_or_empty
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.language_id import fit_languages, identify_languages
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.line_dedup import dedup_lines
from tillstream.llm.minhash import SimilarityConfig
from tillstream.llm.mixing import Budget, assign_cyclic_weights, plan_mix
from tillstream.llm.near_dedup import find_near_duplicates
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.simhash import compute_fingerprints, with_neighbours
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = Budget(ratio=1.5, max_epochs=2)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

# The (divisor, remainder) of the doc_id hash that selects each classifier's holdout set.
_TOXICITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)
_QUALITY_FOLD = (3, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar's vocabulary and calibration on the training labels in ``data_dir``."""
    labels = _read_training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for insults and threats, and return the matched clauses."""
    scores = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scores, _TOXICITY_FOLD)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with 4-word shingle Jaccard similarity >= 80%, keeping the smallest id."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=4, percent=80)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document to determine its eligibility for training."""
    return scan_licenses(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case and keeping the largest id."""
    digest = sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    groups = find_exact_duplicates(read_documents(spark, data_dir), carry=[digest])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= 80% with an earlier line."""
    return dedup_lines(read_documents(spark, data_dir), percent=80)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document to sample to match the source weights."""
    documents = read_documents(spark, data_dir)
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_BUDGET
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its bytes."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(_LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count its neighbours within Hamming distance 3."""
    return with_neighbours(compute_fingerprints(read_documents(spark, data_dir)))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return the pieces with their checksums."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by whether it compresses more like good or bad text."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(
        documents, _read_training_labels(spark, data_dir, "quality", _QUALITY_FOLD)
    )
    return _select_predictions(score_quality(documents, model), _QUALITY_FOLD)


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into windows of up to 2048 tokens. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(
        documents, os.path.join(resolved_dir, TOKENIZER_FILE), END_ID
    )
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step", "device", "ids"),
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    divisor, remainder = fold
    return crc32(col("doc_id").cast("string")) % divisor == remainder


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~_is_held_out(fold)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _is_held_out(fold).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *scores.columns[2:])
