"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in its longest known context; if it
never followed that context, an escape is encoded and the model backs off to the next shorter one,
excluding the bytes already ruled out (Moffat's method C with exclusion). Statistics are frozen
after training. The predicted language is the one that encodes the text in the fewest bits.

An *n-gram* is a context plus the byte that follows it, packed into a little-endian integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    get,
    lit,
    octet_length,
    when,
)

from tillstream.llm.corpus import PassthroughColumns, carried, text_or_empty, working_on
from tillstream.llm.training import SampleLimits, sample_labelled_documents
from tillstream.llm.vectors import (
    to_list_array,
    eight_byte_windows,
    concat_text_bytes,
    make_text_udf,
)

UNDETERMINED = "und"

# Code lengths are integer multiples of 1 / _FIXED_POINT_SCALE bits, so sums are order-independent.
_FIXED_POINT_SCALE = 1 << 24
_BYTES_PER_BLOCK = 1 << 21

# One level of a context tree: (sorted n-grams, n-gram costs, sorted contexts, escape costs).
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Context trees by language, each stored as levels from depth ``order`` down to 0."""

    order: int
    trees: dict[str, list[Level]]


def fit_languages(
    documents: DataFrame,
    order: int = 4,
    limits: SampleLimits = SampleLimits(rows=20_000, text_bytes=32 << 20),
) -> LanguageModel:
    """Train on a bounded sample of texts labelled by ``lang``, with contexts up to ``order`` bytes."""
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    with working_on(documents) as workspace:
        sample = sample_labelled_documents(documents, labels, limits, workspace).select(
            "label", "text"
        )
        partial_counts = sample.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        counts = (
            partial_counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    trees = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: PassthroughColumns = ()
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` per row, without a shuffle.

    ``score`` is the predicted language's probability for the whole text, normalised over all
    languages. Ties go to the first language in code point order. A null text, a text with no
    letters, or a model with no languages gives ``und`` with score 0. The prediction depends only on
    the text, so duplicate rows get the same result.
    """
    text = text_or_empty()
    scored = documents.select(
        carried(carry),
        (text.rlike(r"\p{L}") & lit(bool(model.trees))).alias("decidable"),
        octet_length(text).alias("bytes"),
        code_lengths(documents.sparkSession, model, text).alias("bits"),
    )
    is_decidable = col("decidable")
    min_bits = array_min("bits")
    languages = lit(list(model.trees)).cast("array<string>")
    best_lang = get(languages, array_position("bits", min_bits).cast("int") - 1)
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return scored.select(
        "row.*",
        when(is_decidable, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_decidable, 1 / normaliser).otherwise(0.0).alias("score"),
        when(is_decidable, min_bits / col("bytes")).alias("bits_per_byte"),
    )


def code_lengths(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return the code length in bits of a non-null text under each of the model's languages."""
    # The sample limits also bound the broadcast: a level has at most one n-gram per training byte.
    broadcast_trees = spark.sparkContext.broadcast(list(model.trees.values()))
    order = model.order
    return make_text_udf(
        lambda texts: _compute_code_lengths(texts, broadcast_trees.value, order),
        "array<double>",
        8 * _BYTES_PER_BLOCK,
    )(text)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, one per byte, with each text's start and end offsets in the block.

    Each text is left-padded with line feeds as its initial context. N-grams that fall between two
    texts belong to neither.
    """
    data, text_offsets = concat_text_bytes(texts, b"\n" * order)
    windows = eight_byte_windows(data)
    for block_start in range(0, len(data), _BYTES_PER_BLOCK):
        ngrams = (
            windows[block_start : block_start + _BYTES_PER_BLOCK]
            & (1 << 8 * order + 8) - 1
        ).view(np.int64)
        starts = np.clip(text_offsets[:-1] - block_start, 0, len(ngrams))
        yield ngrams, starts, np.clip(
            text_offsets[1:] - order - block_start, 0, len(ngrams)
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], lang))
            for ngrams, starts, ends in _iter_ngrams(texts, order):
                text_ngrams = np.concatenate(
                    [ngrams[start:end] for start, end in zip(starts, ends)]
                )
                unique_ngrams, counts = np.unique(text_ngrams, return_counts=True)
                langs = pa.repeat(lang, len(unique_ngrams))
                yield pa.record_batch(
                    {"lang": langs, "gram": unique_ngrams, "count": counts}
                )


def _build_context_tree(
    max_order_ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Compute the n-gram and escape costs at every depth from the highest-order n-gram counts."""
    levels, lower_order = [], None
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            max_order_ngrams >> 8 * (order - depth), return_inverse=True
        )
        ngram_counts = np.bincount(ngram_idx, counts)
        contexts, context_idx = np.unique(
            ngrams & (1 << 8 * depth) - 1, return_inverse=True
        )
        escape_counts = np.bincount(context_idx)
        totals = np.bincount(context_idx, ngram_counts) + escape_counts
        probs = ngram_counts / totals[context_idx]
        # Exclusion: after an escape, the shorter context gives no probability to bytes seen here.
        if lower_order:
            excluded_mass = np.bincount(
                context_idx,
                lower_order[1][np.searchsorted(lower_order[0], ngrams >> 8)],
            )
        else:
            excluded_mass = escape_counts / 256
        levels.append(
            (
                ngrams,
                _probability_to_cost(probs),
                contexts,
                _probability_to_cost(escape_counts / totals / (1 - excluded_mass)),
            )
        )
        lower_order = ngrams, probs
    return levels[::-1]


def _probability_to_cost(probs: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probs) * _FIXED_POINT_SCALE).astype(np.int64)


def _compute_code_lengths(
    texts: pa.Array, trees: list[list[Level]], order: int
) -> pa.Array:
    totals = np.zeros((len(texts), len(trees)), np.int64)
    for ngrams, starts, ends in _iter_ngrams(texts, order):
        codes, unique_ngrams = pd.factorize(ngrams, sort=True)
        cumulative_costs = np.zeros(len(ngrams) + 1, np.int64)
        for lang_idx, tree in enumerate(trees):
            np.cumsum(
                _compute_ngram_costs(unique_ngrams, tree)[codes],
                out=cumulative_costs[1:],
            )
            totals[:, lang_idx] += cumulative_costs[ends] - cumulative_costs[starts]
    return to_list_array(
        totals.ravel() / _FIXED_POINT_SCALE, np.full(len(texts), len(trees))
    )


def _compute_ngram_costs(ngrams: np.ndarray, tree: list[Level]) -> np.ndarray:
    costs = np.zeros(len(ngrams), np.int64)
    pending_idx = np.arange(len(ngrams))
    for depth, (known_ngrams, known_costs, contexts, escape_costs) in zip(
        reversed(range(len(tree))), tree
    ):
        found, indices = _lookup_sorted(known_ngrams, ngrams)
        costs[pending_idx[found]] += known_costs[indices]
        pending_idx = pending_idx[~found]
        ngrams = ngrams[~found]
        found, indices = _lookup_sorted(contexts, ngrams & (1 << 8 * depth) - 1)
        costs[pending_idx[found]] += escape_costs[indices]
        ngrams = ngrams >> 8
    costs[pending_idx] += 8 * _FIXED_POINT_SCALE
    return costs


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted table, and their indices in the table."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[indices] == keys
    return found, indices[found]
