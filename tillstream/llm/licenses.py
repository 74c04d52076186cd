"""Detect licences by matching passages to templates on the Dice coefficient of word bigrams."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstream.functions.binding import bind
from tillstream.llm.corpus import PassthroughColumns, carried, text_or_empty
from tillstream.llm.license_templates import TEMPLATES, Template

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
# A line with no words; it may still contain a comment marker or a horizontal rule.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}]*\n"
# Copyright statements are stripped because holders and years vary and cannot match a template.
_COPYRIGHT_PATTERN = (
    r"(?m)(?:copyright *(?:\(c\)|©|\d{4})|©).*?(?=\. |all rights reserved|$)"
)
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "https://": "http://",
    "non-commercial": "noncommercial",
    "non commercial": "noncommercial",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    percent: int = 80,
    carry: PassthroughColumns = (),
) -> DataFrame:
    """Return ``doc_id``, the primary ``license``, its ``dice`` score and all ``matches`` per row.

    Matching ignores case, punctuation, comment markers, copyright holders and some spelling
    variants. The passages compared are each sentence, each line, each window of consecutive
    paragraphs up to the largest paragraph count of any template, and the whole text. A passage
    matches its most similar template if the Dice coefficient of their bigram sets is at least
    ``percent`` percent. Ties go to the template with more shared bigrams, then by licence id.

    ``matches`` holds the best ``passage`` for each ``license``, in descending order of ``shared``
    bigram count; passages contained in a larger match are dropped. A null, empty or unlicensed text
    has no matches and a null licence. Rows, including duplicates, are scanned independently without
    a shuffle.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    catalogue = _build_template_catalogue(documents.sparkSession, templates)
    max_paragraphs = max(
        (template.text.count("\n\n") + 1 for template in templates), default=1
    )

    def scan_text(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passage_matches = _find_passage_matches(
                text, candidates, percent, max_paragraphs
            )
            return when(
                F.size(candidates) > 0, _summarise_matches(passage_matches)
            ).otherwise(array())

        return bind(
            _find_candidate_templates(text, catalogue, percent), match_candidates
        )

    matches = bind(_normalise_text(text_or_empty()), scan_text)
    scanned = documents.select(carried(carry), explode(array(matches)).alias("matches"))
    top_match = get("matches", 0)
    return scanned.select(
        "row.*",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        "matches",
    )


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _COPYRIGHT_PATTERN, "")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_bigrams(text: Column) -> Column:
    """Return all word bigrams, including duplicates."""

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))

    return bind(_words(text), to_bigrams)


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Collect each template's ``license`` and ``bigrams``, tokenised the same way as documents."""
    templates_json = json.dumps([template._asdict() for template in templates])
    templates_df = spark.range(1).select(
        inline(
            from_json(
                lit(templates_json), "array<struct<license: string, text: string>>"
            )
        )
    )
    bigrams = array_distinct(_extract_bigrams(_normalise_text(col("text")))).alias(
        "bigrams"
    )
    return [
        row.asDict()
        for row in templates_df.select("license", bigrams).collect()
        if row.bigrams
    ]


def _can_meet_threshold(overlap: Column, set_size: Column, percent: int) -> Column:
    """Check whether a set of ``set_size`` bigrams can meet the Dice threshold with ``overlap`` shared."""
    return overlap.cast("long") * (200 - percent) >= set_size.cast("long") * percent


def _find_candidate_templates(
    text: Column, catalogue: list[dict], percent: int
) -> Column:
    """Return the templates that overlap the whole text enough for some passage to possibly match."""
    templates = from_json(
        lit(json.dumps(catalogue)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    vocabulary = sorted(
        {bigram for template in catalogue for bigram in template["bigrams"]}
    )

    def filter_templates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            size = F.size(template["bigrams"])
            overlap = F.size(array_intersect(template["bigrams"], known_bigrams))
            return _can_meet_threshold(
                F.size(known_bigrams), size, percent
            ) & _can_meet_threshold(overlap, size, percent)

        return F.filter(templates, has_enough_overlap)

    known_bigrams = F.filter(
        _extract_bigrams(text), lambda bigram: bigram.isin(vocabulary)
    )
    return bind(array_distinct(known_bigrams), filter_templates)


def _find_passage_matches(
    text: Column, templates: Column, percent: int, max_paragraphs: int
) -> Column:
    def match_passage(passage: Column) -> Column:
        bigrams = array_distinct(_extract_bigrams(passage))
        return bind(
            bigrams,
            lambda bigram_set: _find_best_match(
                passage, bigram_set, templates, percent
            ),
        )

    def null_if_too_large(paragraph: Column) -> Column:
        """Return null if the paragraph, and so any window with it, is too large for every template."""
        max_template_size = array_max(
            transform(templates, lambda template: F.size(template["bigrams"]))
        )
        size = F.size(array_distinct(_extract_bigrams(paragraph)))
        return when(_can_meet_threshold(max_template_size, size, percent), paragraph)

    def match_window(window: Column) -> Column:
        return when(
            forall(window, isnotnull), bind(array_join(window, "\n"), match_passage)
        )

    def match_paragraph_windows(paragraphs: Column) -> Column:
        def match_windows_starting_at(_: Column, first: Column) -> Column:
            def match_window_ending_at(last: Column) -> Column:
                # Avoid slice(), which would copy all of a long text's paragraphs for each window.
                window = transform(sequence(first, last), lambda i: paragraphs[i])
                return bind(window, match_window)

            end = least(first + max_paragraphs, F.size(paragraphs))
            return transform(sequence(first, end - 1), match_window_ending_at)

        return flatten(transform(paragraphs, match_windows_starting_at))

    passages = concat(
        split(text, _SENTENCE_END_PATTERN), split(text, "\n"), array(text)
    )
    paragraphs = transform(split(text, _PARAGRAPH_END_PATTERN), null_if_too_large)
    matches = concat(
        transform(array_distinct(passages), match_passage),
        bind(paragraphs, match_paragraph_windows),
    )
    return F.filter(matches, lambda match: match.isNotNull())


def _find_best_match(
    passage: Column, bigrams: Column, templates: Column, percent: int
) -> Column:
    """Return the passage's best match, or null. Scores are negated so the best match sorts first."""
    size = F.size(bigrams)

    def passes_length_filter(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        return _can_meet_threshold(
            least(size, template_size), greatest(size, template_size), percent
        )

    def score_template(template: Column) -> Column:
        total_size = size + F.size(template["bigrams"])
        return bind(
            F.size(array_intersect(bigrams, template["bigrams"])),
            lambda overlap: when(
                200 * overlap >= percent * total_size,
                struct(
                    (-2 * overlap / total_size).alias("dice"),
                    (-overlap).alias("shared"),
                    template["license"].alias("license"),
                    array_join(_words(passage), " ").alias("words"),
                ),
            ),
        )

    return array_min(
        transform(F.filter(templates, passes_length_filter), score_template)
    )


def _summarise_matches(passage_matches: Column) -> Column:
    """Keep the best match for each licence, dropping any that is contained in a larger match."""

    def drop_nested_matches(matches: Column) -> Column:
        def is_nested_in(match: Column, other: Column) -> Column:
            return (other["shared"] < match["shared"]) & other["words"].contains(
                match["words"]
            )

        return F.filter(
            matches,
            lambda match: ~exists(matches, lambda other: is_nested_in(match, other)),
        )

    def dedup_by_license(matches: Column) -> Column:
        def take_first_occurrences(license_ids: Column) -> Column:
            positions = transform(
                array_distinct(license_ids), lambda x: array_position(license_ids, x)
            )
            return transform(positions, lambda position: matches[position - 1])

        return bind(matches["license"], take_first_occurrences)

    best_matches = bind(
        bind(sort_array(passage_matches), dedup_by_license), drop_nested_matches
    )
    return transform(
        array_sort(best_matches, lambda left, right: left["shared"] - right["shared"]),
        lambda match: struct(
            match["license"].alias("license"),
            (-match["dice"]).alias("dice"),
            (-match["shared"]).alias("shared"),
            match["words"].alias("passage"),
        ),
    )
