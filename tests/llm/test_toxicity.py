"""Test toxicity scoring against hand-computed weights, and training. Abusive text is synthetic."""

import itertools
import random

import pytest

from tests.llm.made_up import (
    make_corpus_df,
    make_edge_case_rows,
    generate_words,
    records,
)
from tests.support import collect_sorted_rows
from tillstream.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tillstream.llm.transducers import compose, build_transition_table

WEIGHTS = {
    "What a stupid bug.": [1.0],
    "You are an idiot.": [2.0],
    "Idiots like you never learn.": [2.0],
    "You total idiot!": [3.0],
    "You stupid fool": [2.0 + 2.5],
    "You are not an idiot.": [0.2],
    "You aren't stupid, but you are a fool.": [0.2, 2.0],
    "No, you are an idiot.": [2.0],
    "Someone said you are an idiot. You are a fool.": [0.4, 2.0],
    'The post read "You idiot. You fool." Stupid!': [0.4, 0.4, 1.0],
    "I will kill you.": [3.0],
    "I will not kill you.": [0.3],
    "You will die.": [3.0],
    "Ich werde dich töten.": [3.0],
    "I will kill the process. Die Katze sieht dich.": [],
    "A foolproof dumbbell.": [],
    "Y0u are an 1D10T.": [2.0],
    "You stuuuupid f**l": [2.0 + 2.5],
    "You are n0t an id\u200biot.": [0.2],
    "I will k1ll you.": [3.0],
    "Dial 5748 if you lost the key f00l9.": [],
}


def score_texts(spark, texts, model=ToxicityModel()) -> list[dict]:
    scored_rows = records(
        score_toxicity(make_corpus_df(spark, list(enumerate(texts))), model)
    )
    return sorted(scored_rows, key=lambda row: row["doc_id"])


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate labelled texts; toxic ones use a frequent fake insult or rare ones sharing a stem."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = generate_words(rng, 60) + ["fool"]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            insult = "grobnik" if i % 8 else "zarg" + generate_words(rng, 1)[0]
            words.insert(rng.randrange(60), insult)
        examples.append((" ".join(words), toxic))
    return examples


def test_clause_weight_depends_on_target_negation_and_speaker(spark):
    for (text, expected), row in zip(WEIGHTS.items(), score_texts(spark, WEIGHTS)):
        assert [clause["weight"] for clause in row["clauses"]] == pytest.approx(
            expected
        ), text
        assert (row["score"] >= 0.5) == (sum(expected) > 1.5), text


def test_reports_clause_offset_at_end_of_long_text(spark):
    text = "Schöne Grüße 😀.\n" * 20_000 + "Well; you idiot ! Bye."
    ((clause,),) = [row["clauses"] for row in score_texts(spark, [text])]
    assert (clause["start"], clause["clause"]) == (text.index("you idiot"), "you idiot")


def test_reports_obfuscated_clause_with_original_spelling(spark):
    (row,) = score_texts(spark, ["Noooooo.\nWell; you *m0r0n* here! Bye."])
    assert row["clauses"] == [
        {"start": 15, "clause": "you *m0r0n* here", "weight": 2.0}
    ]


def test_composition_equals_running_transducers_sequentially():
    def run_transducer(transducer, symbols):
        state, outputs, total_weight = 0, [], 1.0
        for symbol in symbols:
            state, output, weight = transducer[state][symbol]
            outputs.append(output)
            total_weight *= weight
        return outputs, total_weight

    delay = build_transition_table(
        lambda last, symbol: (symbol, last, 2.0 if last == symbol else 1.0), "a", "ab"
    )
    parity = build_transition_table(
        lambda odd, symbol: (odd ^ (symbol == "b"), "ab"[odd], 3.0**odd), 0, "ab"
    )
    for symbols in itertools.product("ab", repeat=5):
        intermediate, delay_weight = run_transducer(delay, symbols)
        outputs, parity_weight = run_transducer(parity, intermediate)
        assert run_transducer(compose(delay, parity), symbols) == (
            outputs,
            delay_weight * parity_weight,
        )


def test_fit_adds_new_insults_and_removes_harmless_words_from_lexicon(spark):
    examples = (
        generate_labelled_texts(1, 400)
        + [("one copied grobnik text with an oddword in it", 1)] * 40
    )
    documents_df = make_corpus_df(
        spark,
        make_edge_case_rows() + [(n, text) for n, (text, _) in enumerate(examples)],
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    labels += [(9001, 1), (9004, None), (None, 1), (777_777, 0), (1, 0)]
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert "grobnik" in model.lexicon.words and "zarg" in model.lexicon.stems
    assert not {"fool", "oddword"} & model.lexicon.words.keys()

    texts, expected_labels = zip(*generate_labelled_texts(2, 200))
    assert (
        tuple(row["score"] >= 0.5 for row in score_texts(spark, texts, model))
        == expected_labels
    )


def test_drops_only_toxic_rows(spark):
    clean_df = make_corpus_df(spark, make_edge_case_rows())
    filtered_df = drop_toxic(
        make_corpus_df(spark, make_edge_case_rows() + [(9004, "You idiot.")]),
        ToxicityModel(),
    )
    assert filtered_df.columns == clean_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(clean_df)


def test_fit_returns_default_model_without_training_data(spark):
    empty_df = make_corpus_df(spark, [])
    model = fit_toxicity(empty_df, spark.sql("SELECT 1L AS doc_id, 1 AS label"))
    assert model == ToxicityModel() and score_toxicity(empty_df, model).count() == 0
