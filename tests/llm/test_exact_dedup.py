"""Test exact deduplication against a reference implementation that groups by the full text."""

import re
from collections import defaultdict

from tests.llm.made_up import make_corpus_df, lower_ascii, make_edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstream.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def by_hand(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_separates_distinct_texts_and_groups_hot_key(spark):
    rows = make_edge_case_rows() + [(i, "Hot " + "tT"[i % 2]) for i in range(400)]
    rows += [(500, "abc"), (501, "abd"), (502, "p" * 300 + "a"), (503, "p" * 300 + "b")]
    assert_rows_equal(find_exact_duplicates(make_corpus_df(spark, rows)), by_hand(rows))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_corpus_df(
        spark,
        make_edge_case_rows() + [(1, "same", "b"), (1, "same", "a"), (1, "same", "a")],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    texts = [lower_ascii(text) for (text,) in collect_sorted_rows(deduped_df, "text")]
    assert sorted(texts) == sorted(
        {lower_ascii(text) for (text,) in collect_sorted_rows(docs_df, "text")}
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    groups_df = find_exact_duplicates(make_corpus_df(spark, []))
    groups_df.explain()
    assert groups_df.count() == 0
    assert not re.search("Python|Arrow", capsys.readouterr().out)
