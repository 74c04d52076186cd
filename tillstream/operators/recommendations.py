"""Recommend items a card has not bought yet, using implicit-feedback matrix factorization."""

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_except,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
)

from tillstream.functions.text import is_non_empty
from tillstream.operators.flatten import line_items
from tillstream.operators.ranking import with_row_number, top_per_group
from tillstream.operators.skew import salted_join
from tillstream.storage.workspace import Workspace

CARD = "customer_card_no"
PURCHASE_KEY = [CARD, "item_code"]


def get_distinct_purchases(invoices: DataFrame) -> DataFrame:
    """Return the distinct (card, item) pairs purchased."""
    items = line_items(invoices.where(is_non_empty(CARD)), "item_code")
    return items.where(isnotnull("item_code")).select(*PURCHASE_KEY).distinct()


def fit_latent_factors(
    history: DataFrame, workspace: Workspace, rank: int = 16, max_iter: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return card and item ``features``, whose dot product is the preference score."""
    id_mappings = {}
    ratings = history.withColumn("rating", lit(1.0))
    for key_col, other_col, als_col in [
        (CARD, "item_code", "user"),
        ("item_code", CARD, "item"),
    ]:
        indexed_keys = with_row_number(
            history.select(key_col).distinct(), [key_col], workspace
        )
        id_mappings[als_col] = workspace.stage(
            indexed_keys.select(key_col, col("row_no").cast("int").alias("id"))
        )
        id_lookup = id_mappings[als_col].withColumnRenamed("id", als_col)
        key_counts = history.groupBy(key_col).count()
        ratings = salted_join(ratings, id_lookup, key_col, other_col, sizes=key_counts)

    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(history.rdd.getNumPartitions(), parallelism)
    als = ALS(
        rank=rank, maxIter=max_iter, implicitPrefs=True, alpha=2.0, regParam=0.1, seed=7
    )
    model = als.setNumBlocks(num_blocks).fit(ratings)
    card_factors = id_mappings["user"].join(model.userFactors, "id").drop("id")
    return card_factors, id_mappings["item"].join(model.itemFactors, "id").drop("id")


def recommend_popular_items(
    history: DataFrame, workspace: Workspace, limit: int = 5
) -> DataFrame:
    """Recommend the most popular items each card hasn't bought, ranked in ``place``, as a baseline.

    Popularity is the number of buyers. For a card that has bought n items, only the top
    ``limit`` + n of the ranking need to be considered.
    """
    buyer_counts = (
        history.groupBy("item_code").count().withColumn("rarity", -col("count"))
    )
    ranking = workspace.stage(
        with_row_number(buyer_counts, ["rarity", "item_code"], workspace)
    )
    purchased_ranks = salted_join(history, ranking, "item_code", CARD, sizes=ranking)
    purchased_ranks = purchased_ranks.groupBy(CARD).agg(
        collect_list("row_no").alias("owned")
    )
    candidate_ranks = sequence(lit(0).cast("long"), F.size("owned") + (limit - 1))
    unpurchased_ranks = F.slice(array_except(candidate_ranks, "owned"), 1, limit)
    recommended_ranks = workspace.stage(
        purchased_ranks.select(
            CARD, posexplode(unpurchased_ranks).alias("before", "row_no")
        )
    )
    recommendations = salted_join(recommended_ranks, ranking, "row_no", CARD)
    return recommendations.selectExpr(
        CARD, "before + 1 AS place", "item_code", "double(count) AS score"
    )


def suggestions(
    history: DataFrame,
    card_factors: DataFrame,
    item_factors: DataFrame,
    limit: int = 5,
    tile: int = 2048,
) -> DataFrame:
    """Return the ``limit`` highest-scoring items each card hasn't bought, ranked in ``place``.

    The card-by-item matrix is scored in tiles of about ``tile`` x ``tile`` cells, and each tile
    emits only its top items per card. Nothing is broadcast, so both sides can be of any size.
    """
    cardinalities = history.agg(*map(approx_count_distinct, PURCHASE_KEY)).first()
    num_tile_rows, num_tile_cols = (
        max(1, math.ceil(size / tile)) for size in cardinalities
    )

    def group_by_tile(
        df: DataFrame,
        key: str,
        hash_axis: tuple[str, int],
        replicate_axis: tuple[str, int],
    ):
        return (
            df.withColumn(hash_axis[0], pmod(F.hash(key), lit(hash_axis[1])))
            .withColumn(
                replicate_axis[0], explode(sequence(lit(0), lit(replicate_axis[1] - 1)))
            )
            .groupBy("tile_row", "tile_column")
        )

    def select_top_items(
        cards_pdf: pd.DataFrame, items_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if cards_pdf.empty or items_pdf.empty:
            return pd.DataFrame()
        items_pdf = items_pdf.sort_values("item_code")
        item_codes = pd.Index(items_pdf["item_code"])
        scores = (
            np.stack(cards_pdf["features"]).astype(float)
            @ np.stack(items_pdf["features"]).T
        )
        card_idx = np.arange(len(cards_pdf))
        purchased_rows = np.repeat(card_idx, cards_pdf["owned"].map(len))
        purchased_cols = item_codes.get_indexer(
            np.concatenate(cards_pdf["owned"].to_numpy())
        )
        scores[
            purchased_rows[purchased_cols >= 0], purchased_cols[purchased_cols >= 0]
        ] = -np.inf
        results = []
        for _ in range(limit):
            best_idx = scores.argmax(axis=1)
            best_items = {
                CARD: cards_pdf[CARD],
                "item_code": item_codes[best_idx],
                "score": scores[card_idx, best_idx],
            }
            results.append(pd.DataFrame(best_items)[best_items["score"] > -np.inf])
            scores[card_idx, best_idx] = -np.inf
        return pd.concat(results)

    # Each card's item list is bounded by the catalog size, regardless of its invoice count.
    cards_with_history = (
        history.groupBy(CARD)
        .agg(collect_list("item_code").alias("owned"))
        .join(card_factors, CARD)
    )
    row_axis = ("tile_row", num_tile_rows)
    col_axis = ("tile_column", num_tile_cols)
    candidates = (
        group_by_tile(cards_with_history, CARD, row_axis, col_axis)
        .cogroup(group_by_tile(item_factors, "item_code", col_axis, row_axis))
        .applyInPandas(
            select_top_items, f"{CARD} string, item_code string, score double"
        )
    )
    top_items = top_per_group(candidates, [CARD], [desc("score"), "item_code"], limit)
    return top_items.select(CARD, "place", "item_code", "score")


def hits(
    recommendations: Mapping[str, DataFrame], holdout_purchases: DataFrame
) -> dict[str, int]:
    """Count how many of each method's recommendations appear in ``holdout_purchases``."""
    labeled_dfs = [
        df.withColumn("method", lit(name)) for name, df in recommendations.items()
    ]
    matched = reduce(DataFrame.union, labeled_dfs).join(
        holdout_purchases, PURCHASE_KEY, "left_semi"
    )
    return dict.fromkeys(recommendations, 0) | dict(
        matched.groupBy("method").count().collect()
    )
