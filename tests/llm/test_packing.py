"""Test that sequence packing is a lossless round trip between documents and sequences."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.made_up import (
    make_corpus_df,
    make_edge_case_rows,
    generate_words,
    records,
)
from tests.support import assert_rows_equal
from tillstream.llm.packing import assemble_sequences, pack_documents
from tillstream.llm.packing_plan import Tiers, plan_packing

TIERS = Tiers(windows=(16, 32, 64, 128), devices=2, device_tokens=1024)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        " ".join(generate_words(rng, int(rng.expovariate(0.05)))) for _ in range(600)
    ]
    texts += ["It's é ́x, <|endoftext|> ΟΔΟΣ ΟΔΟΣ. 3.14 a\x1cb 中文 !?!. a\x01b"]
    return make_edge_case_rows() + list(enumerate(texts))


def group_pieces(pieces: list[dict], key: str, order: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        assert piece[order] == sum(
            previous["length"] for previous in groups[piece[key]]
        )
        groups[piece[key]].append(piece)
    return list(groups.values())


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(
        make_corpus_df(spark, generate_rows()), get_tokenizer_path(), 1, TIERS
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_reconstruct_document_token_ids_followed_by_eos(spark, name):
    rows = generate_rows()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    pieces_df = pack_documents(
        make_corpus_df(spark, rows), get_tokenizer_path(name), 7, TIERS, carry=["text"]
    )
    documents = group_pieces(records(pieces_df), "row_no", "start")
    packed_counts = Counter(
        (doc_pieces[0]["doc_id"], doc_pieces[0]["text"]) for doc_pieces in documents
    )
    assert packed_counts == Counter(row[:2] for row in rows)
    for doc_pieces in documents:
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        assert token_ids == [
            *tokenizer.encode(
                doc_pieces[0]["text"] or "", add_special_tokens=False
            ).ids,
            7,
        ]
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(token_ids)}
        assert all(len(piece["ids"]) == 4 * piece["length"] > 0 for piece in doc_pieces)


def test_at_most_one_partial_sequence_and_few_unnecessary_splits(packed):
    pieces = records(packed)
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert (
        sum(sum(p["length"] for p in seq) != seq[0]["window"] for seq in sequences) <= 1
    )
    assert len({seq[0]["window"] for seq in sequences}) >= 3
    split_docs = {piece["row_no"] for piece in pieces if piece["start"] % 128}
    assert len(split_docs) < 0.1 * len(generate_rows())


def test_each_step_uses_one_tier_and_balances_load_across_devices(packed):
    windows_by_step = defaultdict(set)
    token_counts = Counter()
    costs = Counter()
    for sequence in records(assemble_sequences(packed)):
        step_device = sequence["step"], sequence["device"]
        windows_by_step[sequence["step"]].add(sequence["window"])
        token_counts[step_device] += len(sequence["ids"]) // 4
        costs[step_device] += sum(length**2 for length in sequence["lengths"])
    assert max(token_counts.values()) <= TIERS.device_tokens
    assert sorted(windows_by_step) == list(range(len(windows_by_step)))
    for step, (window,) in windows_by_step.items():
        assert abs(costs[step, 0] - costs[step, 1]) <= window**2


def test_layout_is_independent_of_partitioning(spark, packed):
    repacked_df = pack_documents(
        make_corpus_df(spark, generate_rows()).repartition(3),
        get_tokenizer_path(),
        1,
        TIERS,
    )
    assert_rows_equal(repacked_df.drop("row_no"), packed.drop("row_no").toArrow())


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_corpus_df(spark, []), get_tokenizer_path(), 1).count() == 0
    )


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 128), strategies.integers(1, 10**12))
)
def test_plan_assigns_every_token_and_has_bounded_size(histogram):
    runs, _ = plan_packing(histogram, TIERS)
    assigned_tokens, free_capacity = Counter(), {}
    for run in runs:
        assigned_tokens[run.length] += run.end - run.begin
        free_capacity.setdefault(run.first_sequence, run.sequences * run.window)
        free_capacity[run.first_sequence] -= run.end - run.begin
    assert assigned_tokens == {
        length: length * count for length, count in histogram.items()
    }
    assert (
        min(free_capacity.values(), default=0) >= 0
        and sum(free_capacity.values()) < 128
    )
    assert len(runs) <= 20 * 128
