"""Market basket analysis of items that are bought together."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.baskets import (
    build_baskets,
    top_pairs_by_lift,
    find_frequent_itemsets,
    count_item_pairs,
)
from tillstream.operators.graph import page_rank
from tillstream.sources.feeds import read_feed
from tillstream.storage.workspace import Workspace


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of any size that occur in at least three baskets and 0.2% of all baskets.

    These are candidates for bundling and adjacent shelf placement. ``support`` is the fraction of
    baskets containing the itemset; a basket is the distinct item codes for one invoice number.
    """
    with Workspace(spark) as workspace:
        baskets = workspace.stage(build_baskets(read_feed(spark, data_dir, "invoices")))
        return workspace.keep(find_frequent_itemsets(baskets, workspace))


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items for each item, ranked by lift.

    Ranking by lift keeps popular items from dominating every list. A pair must occur in at least
    three baskets; ``confidence`` is the fraction of the item's baskets containing the other item.
    """
    with Workspace(spark) as workspace:
        baskets = workspace.stage(build_baskets(read_feed(spark, data_dir, "invoices")))
        return workspace.keep(top_pairs_by_lift(baskets))


def anchor_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-purchase graph.

    High-scoring items are central to the product range and should be kept in stock. Edges are
    weighted by the number of shared baskets, and the scores sum to 1.
    """
    with Workspace(spark) as workspace:
        baskets = workspace.stage(build_baskets(read_feed(spark, data_dir, "invoices")))
        ranks = page_rank(count_item_pairs(baskets), "together", workspace)
        return workspace.keep(
            ranks.toDF("item_code", "companions", "strength", "score")
        )
