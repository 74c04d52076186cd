"""Check that approximate results match exact results within each plan's error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    query_duckdb,
    at,
    make_feed_df,
    batched_session,
    invoice,
    collect_sorted_rows,
)
from tillstream.operators.sketches import (
    build_daily_reach_sketches,
    estimate_item_reach,
)
from tillstream.plans import feeds_sql, sketches, words


@pytest.fixture(params=["awkward_feeds", "large_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


def assert_counts_approx_equal(estimated, exact):
    """Assert that the last column, an estimated count, is within tolerance and all others match."""
    estimated, exact = collect_sorted_rows(estimated), collect_sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*group, count) in zip(estimated, exact):
        assert abs(estimate - count) <= max(2, 0.05 * count), group


def assert_quantiles(estimates, probabilities, values):
    values, size = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (probability + 0.002) * size + 1
            and upper_rank >= (probability - 0.002) * size - 1
        )


def test_distinct_cards_per_store_and_day(spark, feeds):
    exact_sql = f"""WITH {feeds_sql.SALES}
        SELECT sale_date, store_id, count(*), count(DISTINCT customer_card_no) FROM sales
        WHERE sale_date IS NOT NULL AND customer_card_no != '' GROUP BY ALL"""
    estimated_df = sketches.distinct_cards_approx(batched_session(spark, 3), feeds)
    assert_counts_approx_equal(estimated_df, query_duckdb(feeds, exact_sql))


def test_item_reach_over_rolling_seven_day_window(spark, feeds):
    exact_sql = f"""WITH {feeds_sql.SOLD_ITEMS}, bought AS (
            SELECT item_code, sale_date, customer_card_no AS card FROM sold_items WHERE card != '')
        SELECT d.item_code, d.sale_date, count(*), count(DISTINCT card)
        FROM (SELECT DISTINCT item_code, sale_date FROM bought) d JOIN bought b
            ON d.item_code = b.item_code AND d.sale_date - b.sale_date BETWEEN 0 AND 6
        GROUP BY ALL"""
    assert_counts_approx_equal(
        sketches.item_reach_rolling(spark, feeds), query_duckdb(feeds, exact_sql)
    )


def test_item_reach_counts_distinct_buyers_in_date_range(spark):
    visits = [(0, "a"), (1, "b"), (2, "b"), (2, "c"), (2, ""), (3, "d")]
    basket = [{"item_code": "x"}, None]
    rows = [
        invoice(at(days=day), customer_card_no=card_no, line_items=basket)
        for day, card_no in visits
    ]
    daily_sketches_df = build_daily_reach_sketches(
        make_feed_df(spark, "invoices", rows)
    )
    assert collect_sorted_rows(
        estimate_item_reach(daily_sketches_df, at(days=1).date(), at(days=2).date())
    ) == [("x", 3, 2)]


def test_quantiles_of_invoice_totals(spark, feeds):
    exact_sql = """SELECT store_id, list(total_amount) FROM invoices
        WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_store = dict(collect_sorted_rows(query_duckdb(feeds, exact_sql)))
    store_quantiles = collect_sorted_rows(
        sketches.basket_value_quantiles(batched_session(spark, 3), feeds)
    )
    assert [row[:2] for row in store_quantiles] == [
        (store, len(amounts)) for store, amounts in amounts_by_store.items()
    ]
    for store, _, *estimates in store_quantiles:
        assert_quantiles(estimates, [0.5, 0.9, 0.99], amounts_by_store[store])


def test_quantiles_of_arrival_lags(spark, feeds):
    exact_sql = f"""WITH {feeds_sql.SALES}
        SELECT arrived::DATE, list(epoch_us(arrived) // 1000 - created_time) FROM sales
        WHERE event_time IS NOT NULL GROUP BY ALL"""
    lags_by_day = dict(collect_sorted_rows(query_duckdb(feeds, exact_sql)))
    daily_quantiles = collect_sorted_rows(sketches.arrival_lag_quantiles(spark, feeds))
    assert [row[0] for row in daily_quantiles] == list(lags_by_day)
    for day, count, late_count, negative_lag_count, *estimates in daily_quantiles:
        assert count == len(lags_by_day[day])
        assert late_count == sum(lag > 7_200_000 for lag in lags_by_day[day])
        assert negative_lag_count == sum(lag < 0 for lag in lags_by_day[day])
        assert_quantiles(estimates, [0.5, 0.95, 0.99], lags_by_day[day])


def test_frequent_words(spark, feeds):
    exact_sql = """SELECT word, count(*)
        FROM (SELECT unnest(string_split(line_text, ' ')) AS word FROM text_lines)
        WHERE word != '' GROUP BY ALL"""
    exact_counts = dict(collect_sorted_rows(query_duckdb(feeds, exact_sql)))
    total = sum(exact_counts.values())
    frequent_words = collect_sorted_rows(
        words.frequent_words_bounded(batched_session(spark, 3), feeds)
    )
    assert {row[0] for row in frequent_words} >= {
        w for w, count in exact_counts.items() if count >= total / 500
    }
    for word, estimate, total_words in frequent_words:
        assert total_words == total
        assert exact_counts[word] >= total / 1000
        assert abs(estimate - exact_counts[word]) <= total / 2000
