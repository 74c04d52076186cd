"""Test fitted models and iterative algorithms against single-node reference implementations."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.awkward import generate_edge_case_rows
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    at,
    make_feed_df,
    invoice,
    collect_sorted_rows,
    write_feeds,
)
from tillstream.jobs import models
from tillstream.operators import recommendations
from tillstream.operators.forecast import forecast_demand
from tillstream.operators.graph import connected_components, page_rank
from tillstream.plans import baskets, customers, feeds_sql
from tillstream.sources.feeds import read_feed


@pytest.fixture
def invoices(spark, awkward_feeds):
    return read_feed(spark, awkward_feeds, "invoices")


def reference_page_rank(weights: dict[tuple, int]) -> dict[str, tuple]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[nodes.index(src), nodes.index(dst)] = weight
    adjacency += adjacency.T
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(0)
    scores = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    metrics = zip((adjacency > 0).sum(0), adjacency.sum(0), scores)
    return {node: pytest.approx(row, rel=1e-8) for node, row in zip(nodes, metrics)}


def test_anchor_scores_match_reference_page_rank(spark, awkward_feeds):
    baskets_sql = f"""WITH {feeds_sql.SOLD_ITEMS} SELECT list(DISTINCT item_code) FROM sold_items
        WHERE invoice_number IS NOT NULL AND item_code IS NOT NULL GROUP BY invoice_number"""
    weights = Counter()
    for (codes,) in collect_sorted_rows(query_duckdb(awkward_feeds, baskets_sql)):
        weights.update(itertools.combinations(sorted(codes), 2))
    ranked = collect_sorted_rows(baskets.anchor_item_scores(spark, awkward_feeds))
    assert {row[0]: row[1:] for row in ranked} == reference_page_rank(weights)


def test_page_rank_converges_on_disconnected_path_and_star_graphs(spark, workspace):
    weights = {(f"c{n}", f"c{n + 1}"): n + 1 for n in range(30)}
    weights |= {("hub", f"s{n}"): 1 for n in range(20)}
    edges_df = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], ["first", "second", "w"]
    )
    ranked = collect_sorted_rows(page_rank(edges_df, "w", workspace))
    assert {row[0]: row[1:] for row in ranked} == reference_page_rank(weights)


def test_connected_components_handles_long_paths(spark, workspace):
    edges = [(n, n + 1) for n in range(200) if n != 149]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, ["first", "second"])
    for node, component_id in collect_sorted_rows(
        connected_components(edges_df, workspace)
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(150)),
        set(range(150, 201)),
    ]


def test_propensity_matches_regularised_logistic_regression(
    spark, tmp_path, folder, workspace
):
    # Split each card into several; otherwise every card has a PRIME invoice and the same label.
    rows = generate_edge_case_rows(seed=1)["invoices"]
    for i, row in enumerate(rows):
        if row.get("customer_card_no"):
            row["customer_card_no"] += f"-{i % 12}"
    data_dir = write_feeds(tmp_path, invoices=rows)
    invoices = read_feed(spark, data_dir, "invoices")
    features_sql = """SELECT customer_card_no, count(*) FILTER (customer_type = 'PRIME') > 0,
            ln(count(*)), count(*) FILTER (delivery_type = 'HOME-DELIVERY') / count(*),
            count(*) FILTER (payment_method = 'CARD') / count(*), avg(coalesce(len(line_items), 0))
        FROM invoices WHERE customer_card_no != '' GROUP BY ALL"""
    cards, labels, *features = zip(
        *collect_sorted_rows(query_duckdb(data_dir, features_sql))
    )
    x = np.column_stack([*features, np.ones(len(cards))])
    penalty = np.diag([0.01] * 4 + [0])
    weights = np.zeros(5)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - labels) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x / len(x) + penalty, gradient
        )

    scored_df = models.train_propensity(invoices, folder / "model.json", workspace)
    scores = dict(collect_sorted_rows(scored_df, "customer_card_no", "propensity"))
    assert set(labels) == {True, False}
    assert scores == pytest.approx(dict(zip(cards, probs)), abs=1e-6)
    assert_rows_equal(
        models.score_propensity(invoices, folder / "model.json"), scored_df.toArrow()
    )


def test_propensity_equals_label_for_single_class_input(spark, folder, workspace):
    rows = [invoice(customer_card_no=card, customer_type="PRIME") for card in "ab"]
    scored_df = models.train_propensity(
        make_feed_df(spark, "invoices", rows), folder / "m", workspace
    )
    assert collect_sorted_rows(scored_df, "propensity") == [(1.0,), (1.0,)]


def test_segments_converge_and_beat_spend_quintiles(
    invoices, awkward_feeds, folder, workspace
):
    rfm_sql = """SELECT customer_card_no, ln(count(*)) AS frequency,
            ln(1 + coalesce(sum(total_amount) FILTER (total_amount > 0), 0)) AS spend,
            ((SELECT max(epoch_us(arrived_at)) FROM invoices) - max(epoch_us(arrived_at))) / 864e8
                AS recency
        FROM invoices WHERE customer_card_no != '' GROUP BY customer_card_no"""
    segments_df = models.train_segments(invoices, folder / "model.json", workspace)
    assert_rows_equal(segments_df.drop("segment"), query_duckdb(awkward_feeds, rfm_sql))
    assert_rows_equal(
        models.assign_segments(invoices, folder / "model.json"), segments_df.toArrow()
    )

    by_spend = sorted(
        collect_sorted_rows(segments_df), key=lambda row: (row[2], row[0])
    )
    raw = np.array([row[1:4] for row in by_spend])
    segment = np.array([row[4] for row in by_spend])
    points = (raw - raw.mean(0)) / raw.std(0)
    quintile = np.arange(len(raw)) * 5 // len(raw)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(0) for cluster in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    assert set(segment) == set(range(5))
    assert np.mean(squared_distances(segment).argmin(1) == segment) >= 0.97
    assert (
        segment.choose(squared_distances(segment).T).sum()
        <= quintile.choose(squared_distances(quintile).T).sum()
    )


def test_five_distinct_feature_vectors_produce_five_segments(spark, folder, workspace):
    amounts = [1.0] * 40 + [10.0, 100.0, 1000.0, 10000.0]
    rows = [
        invoice(customer_card_no=str(n), total_amount=a) for n, a in enumerate(amounts)
    ]
    segments_df = models.train_segments(
        make_feed_df(spark, "invoices", rows), folder / "m", workspace
    )
    assert len(set(collect_sorted_rows(segments_df, "segment"))) == 5


def test_forecast_matches_least_squares_fit_per_store(spark, awkward_feeds):
    arrivals_sql = f"WITH {feeds_sql.SALES} SELECT store_id, arrived::DATE FROM sales"
    counts = Counter(collect_sorted_rows(query_duckdb(awkward_feeds, arrivals_sql)))
    first_day = min(day for _, day in counts)
    last_day = max(day for _, day in counts)
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 8)]
    features = np.array(
        [[1, n, day.weekday() >= 5] for n, day in enumerate(days)], float
    )
    expected = []
    for store in {store for store, _ in counts} - {None}:
        coefficients = np.linalg.lstsq(
            features[:-7], [counts[store, day] for day in days[:-7]]
        )[0]
        predictions = (features[-7:] @ coefficients).tolist()
        expected += [
            (store, day, v if v >= 0.001 else 0.0)
            for day, v in zip(days[-7:], predictions)
        ]
    assert_rows_equal(customers.store_demand_forecast(spark, awkward_feeds), expected)


def test_forecast_uses_daily_mean_without_weekend_data(spark):
    rows = [invoice(at(days=day), store_id="S") for day in (0, 0, 3)]
    forecast_df = forecast_demand(make_feed_df(spark, "invoices", rows))
    assert collect_sorted_rows(forecast_df, "expected_invoices") == [(0.75,)] * 7


def test_tiled_and_popular_recommendations_match_brute_force_ranking(
    invoices, workspace
):
    history_df = workspace.stage(recommendations.get_distinct_purchases(invoices))
    purchases = set(collect_sorted_rows(history_df))
    buyer_counts = Counter(code for _, code in purchases)
    ranking = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    expected = []
    for card in {card for card, _ in purchases}:
        unseen = [code for code in ranking if (card, code) not in purchases][:5]
        expected += [
            (card, rank, code, float(buyer_counts[code]))
            for rank, code in enumerate(unseen, 1)
        ]
    cards_df = history_df.selectExpr(
        "customer_card_no", "array(1D) AS features"
    ).distinct()
    item_counts_df = history_df.groupBy("item_code").count()
    items_df = item_counts_df.selectExpr(
        "item_code", "array(double(count)) AS features"
    )
    assert_rows_equal(
        recommendations.suggestions(history_df, cards_df, items_df, tile=5), expected
    )
    assert_rows_equal(
        recommendations.recommend_popular_items(history_df, workspace), expected
    )


def test_cards_with_hash_collision_get_distinct_latent_factors(spark, workspace):
    cards_df = spark.range(300_000).selectExpr(
        "string(id) AS card", "hash(string(id)) AS hash"
    )
    cards_by_hash_df = (
        cards_df.groupBy("hash").agg({"card": "collect_list"}).toDF("hash", "cards")
    )
    first, second = cards_by_hash_df.filter("size(cards) = 2").first().cards
    history_df = spark.createDataFrame(
        [(first, "a"), (second, "b")], recommendations.PURCHASE_KEY
    )
    factors = dict(
        collect_sorted_rows(
            recommendations.fit_latent_factors(history_df, workspace, rank=2)[0]
        )
    )
    assert factors[first] != factors[second]


def test_top_recommendation_is_unpurchased_item_from_own_cluster(spark, tmp_path):
    # Each of the twelve cards in a cluster has bought all but one of that cluster's twelve items.
    rows = [
        invoice(
            at(days=9), customer_card_no="too new", line_items=[{"item_code": "0-0"}]
        )
    ]
    rows += [
        invoice(line_items=[{"item_code": "no card"}]),
        invoice(customer_card_no="no item"),
    ]
    for cluster, missing in itertools.product(range(16), range(12)):
        items = [{"item_code": f"{cluster}-{n}"} for n in range(12) if n != missing] + [
            None,
            {},
        ]
        rows += [
            invoice(customer_card_no=f"{cluster}-{missing}", line_items=items)
            for _ in "ab"
        ]
    recommended_df = customers.item_recommendations(
        spark, write_feeds(tmp_path, invoices=rows)
    )
    top_ranked = collect_sorted_rows(
        recommended_df.filter("place = 1"), "customer_card_no", "item_code"
    )
    assert len(top_ranked) == 16 * 12
    assert all(card == code for card, code in top_ranked)


def test_recommendations_beat_popularity_baseline_on_holdout(
    spark, large_feeds, folder, workspace
):
    purchases_sql = f"""WITH {feeds_sql.SOLD_ITEMS}
        SELECT DISTINCT customer_card_no, item_code FROM sold_items
        WHERE customer_card_no != '' AND item_code IS NOT NULL
            AND {feeds_sql.in_last_week("invoices", "arrived_at")} = """
    train, holdout = (
        set(collect_sorted_rows(query_duckdb(large_feeds, purchases_sql + is_holdout)))
        for is_holdout in ("false", "true")
    )
    invoices = read_feed(spark, large_feeds, "invoices")
    rows = collect_sorted_rows(
        models.recommend_items(invoices, folder / "hits.json", workspace)
    )
    recommended = {(card, code) for card, _, code, _ in rows}
    hits = (folder / "hits.json").read_json()

    assert Counter(card for card, _ in recommended) == {card: 5 for card, _ in train}
    assert not recommended & train
    assert all(a[3] >= b[3] for a, b in itertools.pairwise(rows) if a[0] == b[0])
    assert hits["model"] == len(recommended & holdout) >= 1.1 * hits["popular"]
