"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar is fixed. Labelled documents are used to learn additional insult words and to calibrate
the mapping from a text's clause weights to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    left,
    lit,
    log,
    log1p,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.binding import bind
from tillstream.llm.corpus import (
    PassthroughColumns,
    carried,
    text_or_empty,
    word_count,
    working_on,
)
from tillstream.llm.spelling import SpellingNormalizer
from tillstream.llm.toxicity_grammar import (
    ABUSE,
    INSULT,
    NEGATION,
    SEED_WORDS,
    STOP,
    TRIGGER_SYMBOLS,
    WORD,
    grammar,
)
from tillstream.llm.training import Logistic, SampleLimits, sample_labelled_documents
from tillstream.llm.transducers import Transducer
from tillstream.llm.vectors import make_text_udf

_WORD_PATTERN = r"[\p{L}\p{M}]+"
_TOKEN_PATTERN = regex.compile(_WORD_PATTERN + r"""(?:['’][tT]\b)?|[.!?;,:"“”„«»]|$""")
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "clause": pa.string(), "weight": pa.float64()})
)

_STEM_LENGTHS = range(8, 3, -1)
# A word is learned as an insult if it is at least _LEAST_RATIO times as frequent in toxic texts as
# in clean ones, and a likelihood-ratio test rejects a baseline of _CHANCE_RATIO, which topic or
# language alone could explain.
_LEAST_RATIO = 8.0
_CHANCE_RATIO = 3.0
_LEAST_LOG_LIKELIHOOD = 5.0
_MIN_CLEAN_CONTEXTS = 5


@dataclass(frozen=True)
class Lexicon:
    """Maps ``words`` to a word class and weight, and insult ``stems`` to a weight."""

    words: dict[str, tuple[str, float]] = field(
        default_factory=lambda: {
            word: (symbol, 1.0) for word, symbol in SEED_WORDS.items()
        }
    )
    stems: dict[str, float] = field(default_factory=dict)

    def classify(self, token: str) -> tuple[str, float]:
        if entry := self.words.get(token):
            return entry
        if token.endswith(("'t", "’t")):
            return NEGATION, 1.0
        for length in _STEM_LENGTHS:
            if weight := self.stems.get(token[:length]):
                return INSULT, weight
        return WORD if token else STOP, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and score calibration. The defaults use the seed words and need no training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    calibration: Logistic = Logistic(-4.0, (3.0, 1.5))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=8_000, text_bytes=24 << 20),
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents whose ``doc_id`` has a ``label`` (1 for toxic).

    Scores are calibrated on a held-out fold with a lexicon learned from the other folds, so they
    generalize to unseen texts. Returns the untrained model if either class has no examples.
    """
    untrained = ToxicityModel()
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    with working_on(documents) as workspace:
        sample = sample_labelled_documents(documents, labels, limits, workspace)
        context_counts = workspace.stage(_count_term_contexts(sample))
        lexicon = _learn_lexicon(context_counts)
        if not lexicon:
            return untrained
        train_lexicon = (
            _learn_lexicon(context_counts.filter("NOT held_back")) or lexicon
        )
        holdout = sample.filter("fold = 0").withColumn(
            "clauses", find_abusive_clauses(sample.text, train_lexicon)
        )
        return ToxicityModel(
            lexicon,
            untrained.calibration.refitted(holdout, _feature_columns(), pull=0.2),
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    passthrough_cols: PassthroughColumns = (),
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for each input row.

    The score increases with the clauses' total weight and their weight per word. A null or empty
    text scores like any other text without clauses. The score depends only on the text, so
    duplicate rows get the same result. There is no shuffle, and ``documents`` may be a stream.

    Lexicon words also match when obfuscated with digits, asterisks, repeated letters or invisible
    characters. Clauses are returned in their original spelling.
    """
    return _add_score(documents, carried(passthrough_cols), model).select(
        "row.*", "score", "clauses"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    scored = _add_score(documents, struct("*").alias("row"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def find_abusive_clauses(text: Column, lexicon: Lexicon) -> Column:
    """Return each matched ``clause`` of a non-null text with its ``weight`` and 0-based ``start``."""
    match_fn = partial(_match_texts, lexicon=lexicon, machine=grammar())
    return_type = "array<struct<start: int, clause: string, weight: double>>"
    return make_text_udf(match_fn, return_type, 4 << 20)(make_valid_utf8(text))


def _add_score(
    documents: DataFrame, row_struct: Column, model: ToxicityModel
) -> DataFrame:
    texts = documents.select(row_struct, text_or_empty().alias("text"))
    matched = texts.withColumn(
        "clauses", find_abusive_clauses(col("text"), model.lexicon)
    )
    return matched.withColumn(
        "score", model.calibration.probability(_feature_columns())
    )


def _feature_columns() -> list[Column]:
    """Return the log-scaled total weight of ``clauses`` and weight per 100 words of ``text``."""
    weight = aggregate("clauses.weight", lit(0.0), lambda acc, x: acc + x)
    density = when(weight > 0, 100 * weight / (word_count(col("text")) + 50)).otherwise(
        0.0
    )
    return [log1p(weight), log1p(density)]


def _match_texts(texts: pa.Array, lexicon: Lexicon, machine: Transducer) -> pa.Array:
    """Find the abusive clauses in each text.

    The transducer resets on each line, so lines without a trigger word can be skipped.
    """
    triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word, (symbol, _) in lexicon.words.items():
        if symbol in TRIGGER_SYMBOLS:
            triggers.add_word(word)
    for stem in lexicon.stems:
        triggers.add_word(stem)
    triggers.make_automaton()
    normalize = SpellingNormalizer(lexicon.words)

    def iter_clauses(text: str) -> Iterator[tuple[int, str, float]]:
        line_start = 0
        for line in normalize(text).split("\n"):
            if triggers and any(triggers.iter(line.lower())):
                for start, end, weight in _match_line(line, lexicon, machine):
                    start, end = line_start + start, line_start + end
                    yield start, text[start:end].rstrip(), weight
            line_start += len(line) + 1

    return pa.array(
        [list(iter_clauses(text)) for text in texts.to_pylist()], _CLAUSES_TYPE
    )


def _match_line(
    line: str, lexicon: Lexicon, machine: Transducer
) -> Iterator[tuple[int, int, float]]:
    state, start, clause_weight = 0, None, 0.0
    for token in _TOKEN_PATTERN.finditer(line):
        symbol, word_weight = lexicon.classify(token.group().lower())
        state, output, arc_weight = machine[state][symbol]
        start = token.start() if start is None else start
        if output == ABUSE:
            clause_weight += word_weight * arc_weight
        elif output == STOP:
            if clause_weight:
                yield start, token.start(), clause_weight
            start, clause_weight = None, 0.0


def _count_term_contexts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``term`` in ``toxic`` and ``clean`` texts.

    A context is the pair of adjacent words. Counting contexts rather than occurrences prevents
    duplicates of one text from making all its words look significant.
    """

    def add_context(words: Column) -> Column:
        return transform(
            words,
            lambda word, i: struct(
                word.alias("term"),
                xxhash64(get(words, i - 1), get(words, i + 1)).alias("context"),
            ),
        )

    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    occurrences = sample.select(
        when(col("label") == 1, col("doc_id")).alias("toxic_doc"),
        (col("fold") == 0).alias("held_back"),
        inline(bind(words, add_context)),
    )
    contexts = occurrences.groupBy("term", "held_back", "context").agg(
        F.min("toxic_doc").alias("toxic_doc"),
        bool_or(isnull("toxic_doc")).alias("in_clean"),
    )
    return contexts.groupBy("term", "held_back").agg(
        count("toxic_doc").alias("toxic"),
        count_if("in_clean").alias("clean"),
        F.min("toxic_doc").alias("first_doc"),
        F.max("toxic_doc").alias("last_doc"),
    )


def _learn_lexicon(context_counts: DataFrame) -> Lexicon | None:
    """Build a lexicon from the seed words, dropping benign insults and adding learned ones.

    Words that are not significant on their own are aggregated by prefix and tested as stems.
    """
    total_toxic, total_clean = context_counts.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not (total_toxic and total_clean):
        return None
    toxic, clean = col("toxic"), col("clean")
    ratio = toxic / total_toxic / ((clean + 0.5) / total_clean)
    baseline_share = (
        _CHANCE_RATIO * total_toxic / (_CHANCE_RATIO * total_toxic + total_clean)
    )
    log_likelihood = sum(
        zeroifnull(observed * log(observed / ((toxic + clean) * expected_share)))
        for observed, expected_share in [
            (toxic, baseline_share),
            (clean, 1 - baseline_share),
        ]
    )
    is_significant = (
        (ratio >= _LEAST_RATIO)
        & (log_likelihood >= _LEAST_LOG_LIKELIHOOD)
        & ~col("first_doc").eqNullSafe(col("last_doc"))
    )
    seed_insults = [word for word, symbol in SEED_WORDS.items() if symbol == INSULT]
    is_benign = (
        col("term").isin(seed_insults) & (clean >= _MIN_CLEAN_CONTEXTS) & (ratio < 1.5)
    )

    def aggregate_by_term(df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
        )

    def collect_weights(df: DataFrame) -> dict[str, float | None]:
        weight = when(is_significant, 1 - _CHANCE_RATIO / ratio)
        return dict(sorted(df.select("term", weight).collect()))

    word_stats = aggregate_by_term(context_counts)
    prefixes = array_distinct(array(*(left("term", lit(n)) for n in _STEM_LENGTHS)))
    stem_candidates = word_stats.filter(
        ~is_significant & (F.length("term") >= min(_STEM_LENGTHS))
    )
    stem_stats = aggregate_by_term(
        stem_candidates.withColumn("term", explode(prefixes))
    )
    learned_weights = collect_weights(word_stats.filter(is_significant | is_benign))
    entries = Lexicon().words
    for word, weight in learned_weights.items():
        if weight is None:
            del entries[word]
        else:
            entries.setdefault(word, (INSULT, weight))
    return Lexicon(entries, collect_weights(stem_stats.filter(is_significant)))
