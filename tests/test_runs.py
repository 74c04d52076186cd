"""Compare each catalogue run that has reference SQL with the result of that SQL in DuckDB."""

import importlib

import pytest

from tests.support import (
    query_duckdb,
    assert_rows_equal,
    batched_session,
    get_selected_cases,
    side_by_side,
)
from tillstream.plans import (
    catalogue,
    codecs_sql,
    flatten_sql,
    notifications_sql,
    quality_sql,
    rewards_sql,
)

RUNS = catalogue()

# These results include a raw payload or an unspecified layout; the SQL covers the other columns.
PARTIAL_REFERENCE_SQL = {
    "loyalty_notifications": notifications_sql.NOTIFICATION_FIELDS,
    "continuous_notifications": notifications_sql.NOTIFICATION_FIELDS,
    "publish_items_csv": codecs_sql.CSV_ITEM_FIELDS,
    "publish_invoices_json": codecs_sql.JSON_INVOICE_FIELDS,
    "rewards_per_card": rewards_sql.CARD_TOTALS,
    "avro_logical_types": codecs_sql.TYPED_PAYMENT_FIELDS,
    "compact_item_files": flatten_sql.DAILY_ITEM_TOTALS,
    "rekey_invoice_topic": quality_sql.PLACES_BY_CARD,
}
# Approximate aggregations, models and benchmarks are tested separately.
RUNS_WITHOUT_SQL = {
    "anchor_item_scores",
    "arrival_lag_quantiles",
    "basket_value_quantiles",
    "card_segments",
    "distinct_cards_approx",
    "frequent_words_bounded",
    "item_reach_rolling",
    "item_recommendations",
    "prime_propensity",
    "rate_load_test",
    "store_demand_forecast",
}
MAIN_JOBS = [
    "word_count_stream",
    "flatten_invoice_files",
    "flatten_invoice_topic",
    "loyalty_notifications",
    "notify_and_flatten",
    "publish_items_avro",
    "rewards_per_card",
    "invoices_to_rewards",
]
CASES = [("awkward", name) for name in RUNS if name not in RUNS_WITHOUT_SQL]
CASES += [("stored", name) for name in MAIN_JOBS]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{RUNS[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_feeds, stored_feeds):
    def compute_actual_and_expected(case):
        dataset, name = case
        data_dir, num_batches = (
            (awkward_feeds, 3) if dataset == "awkward" else (stored_feeds, 1)
        )
        expected = query_duckdb(
            data_dir, PARTIAL_REFERENCE_SQL.get(name) or get_reference_sql(name)
        )
        actual = RUNS[name](batched_session(spark, num_batches), data_dir).toArrow()
        return (
            actual.select(expected.column_names)
            if name in PARTIAL_REFERENCE_SQL
            else actual
        ), expected

    with side_by_side(
        compute_actual_and_expected, get_selected_cases(request)
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_run_matches_reference_sql(outcomes, case):
    actual, expected = outcomes[case].result()
    assert len(expected) > 0
    assert_rows_equal(actual, expected)
