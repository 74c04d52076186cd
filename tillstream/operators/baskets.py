"""Market basket analysis: item co-occurrence, lift and frequent itemsets.

A basket is the set of item codes for one invoice number. It is built with partial aggregation,
and its size is bounded by the catalogue regardless of how many rows share that number.
"""

import math
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    stack,
    try_divide,
)

from tillstream.functions import cooccurrence
from tillstream.operators.flatten import line_items
from tillstream.operators.ranking import top_per_group
from tillstream.operators.skew import salted_join
from tillstream.storage.workspace import Workspace

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(cooccurrence)


def build_baskets(invoices: DataFrame) -> DataFrame:
    """Return one row per non-empty basket, with its sorted item codes in ``items``."""
    items = (
        line_items(invoices, "item_code").select("invoice_number", "item_code").dropna()
    )
    codes = sort_array(collect_set("item_code")).alias("items")
    return items.groupBy("invoice_number").agg(codes).select("items")


def count_baskets_per_item(baskets: DataFrame) -> DataFrame:
    items = baskets.select(explode("items").alias("item_code"))
    return items.groupBy("item_code").agg(count("*").alias("baskets"))


def count_item_pairs(baskets: DataFrame, piece: int = 512) -> DataFrame:
    """Count the baskets containing each pair of codes ``first`` < ``second``, as ``together``.

    Each task aggregates its baskets into a sparse co-occurrence matrix, so shuffle size scales with
    the catalogue rather than the number or size of the baskets. A basket with more than ``piece``
    codes is split across tasks in chunks of ``piece`` matrix rows.
    """
    size = F.size("items")
    suffixes = (
        baskets.filter(size > piece)
        .withColumn("start", explode(sequence(lit(1), size, lit(piece))))
        .repartition(baskets.sparkSession.sparkContext.defaultParallelism)
        .select(F.slice("items", col("start"), size))
    )
    count_pairs = partial(cooccurrence.count_together, leading=piece)
    item_lists = baskets.filter(size.between(2, piece)).union(suffixes)
    partial_counts = item_lists.mapInArrow(
        count_pairs, "first string, second string, together long"
    )
    return partial_counts.groupBy("first", "second").agg(
        F.sum("together").alias("together")
    )


def top_pairs_by_lift(
    baskets: DataFrame, min_count: int = 3, limit: int = 5
) -> DataFrame:
    """Return each item's top pairs by lift, among pairs in at least ``min_count`` baskets."""
    both_directions = stack(lit(2), "first", "second", "second", "first")
    pairs = (
        count_item_pairs(baskets)
        .filter(col("together") >= min_count)
        .select(both_directions.alias("item_code", "companion_code"), "together")
    )
    item_counts = count_baskets_per_item(baskets)
    pair_stats = pairs.join(
        item_counts.toDF("companion_code", "with_companion"), "companion_code"
    ).join(item_counts.toDF("item_code", "with_item"), "item_code")
    affinity = col("together") / col("with_companion")
    order = [affinity.desc(), desc("together"), "companion_code"]
    return top_per_group(pair_stats, ["item_code"], order, limit).select(
        "item_code",
        "place",
        "companion_code",
        "together",
        (col("together") / col("with_item")).alias("confidence"),
        (affinity * baskets.count() / col("with_item")).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    workspace: Workspace,
    min_count: int = 3,
    support_divisor: int = 500,
) -> DataFrame:
    """Find all itemsets in at least ``min_count`` baskets with support >= ``1 / support_divisor``.

    Itemsets are mined level by level. For each frequent itemset it contains, a basket is projected
    onto the later codes that are frequent with that itemset, and identical projections are merged.
    """
    basket_count = baskets.count()
    is_frequent = col("baskets") >= max(
        min_count, math.ceil(basket_count / support_divisor)
    )

    frequent_items = workspace.stage(
        count_baskets_per_item(baskets).filter(is_frequent)
    )
    # Safe to collect: at most ``support_divisor`` times the average basket size.
    frequent_codes = [code for (code,) in frequent_items.select("item_code").collect()]
    pruned_items = F.filter("items", lambda code: code.isin(frequent_codes)).alias(
        "items"
    )
    baskets = workspace.stage(baskets.select(pruned_items))
    pairs = count_item_pairs(baskets).select(array("first", "second"), "together")
    levels = [frequent_items.select(array("item_code").alias("item_codes"), "baskets")]
    levels.append(
        workspace.stage(pairs.toDF("item_codes", "baskets").filter(is_frequent))
    )

    empty_itemset = array().cast("array<string>").alias("item_codes")
    projections = baskets.filter(F.size("items") > 2).select(
        empty_itemset, "items", lit(1).alias("baskets")
    )
    while not levels[-1].isEmpty():
        projections = workspace.stage(_extend_and_prune(projections, levels[-1]))
        extended = _extend_itemsets(projections).select(
            "*", explode("items").alias("code")
        )
        candidates = extended.groupBy(
            array_append("item_codes", col("code")).alias("item_codes")
        )
        candidates = candidates.agg(F.sum("baskets").alias("baskets"))
        levels.append(workspace.stage(candidates.filter(is_frequent)))

    return reduce(DataFrame.unionByName, levels).select(
        "item_codes",
        F.size("item_codes").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Extend each itemset with each of its remaining ``items``, keeping the items after that one."""
    exploded = projections.select("*", posexplode("items").alias("place", "code"))
    return exploded.select(
        array_append("item_codes", col("code")).alias("item_codes"),
        F.slice("items", col("place") + 2, F.size("items")).alias("items"),
        "baskets",
    )


def _extend_and_prune(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each itemset by one code, keeping only the items that complete a frequent itemset."""
    codes = col("item_codes")
    extensions_by_prefix = frequent_itemsets.groupBy(
        F.slice(codes, 1, F.size(codes) - 1).alias("item_codes")
    ).agg(collect_list(element_at(codes, -1)).alias("endings"))
    extended = _extend_itemsets(projections).filter(F.size("items") > 1)
    return (
        salted_join(extended, extensions_by_prefix, "item_codes", "items")
        .withColumn(
            "items", F.filter("items", lambda code: array_contains("endings", code))
        )
        .filter(F.size("items") > 1)
        .groupBy("item_codes", "items")
        .agg(F.sum("baskets").alias("baskets"))
    )
