"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.corpus import (
    PassthroughColumns,
    carried,
    row_key,
    replicate_rows,
    text_or_empty,
    word_count,
    working_on,
)
from tillstream.operators.ranking import with_row_number
from tillstream.operators.skew import salted_join
from tillstream.storage.workspace import Workspace

# Expected copy counts are summed as fixed-point integers so that sums are order-independent.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class Budget:
    """Target ``ratio`` times the corpus word count, with at most ``max_epochs`` passes per source."""

    ratio: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if min(self.ratio, self.max_epochs) < 0:
            raise ValueError(f"not a usable budget: {self}")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    carry: PassthroughColumns = (),
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    and ``copies``. Sizes are word counts, 0 for null text. The budget is allocated to sources in
    proportion to their ``weight`` in ``weights``, and any shortfall from a capped source is
    redistributed the same way. Null is treated as a regular source. Sources without a positive
    weight are not sampled.

    ``copies`` is the expected count, ``target / source_size``, rounded up or down. Each source's
    total ``taken`` differs from its ``target`` by at most the size of its longest document.
    Duplicate rows are sampled separately. The result is deterministic for the same rows and seed.
    Empty input returns an empty result.
    """
    with working_on(documents) as workspace:
        rows = workspace.stage(
            documents.select(
                carried(carry),
                _null_safe_source_key(),
                word_count(text_or_empty()).alias("size"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        source_sizes = rows.groupBy("source_key").agg(
            count("*").alias("count"), F.sum("size").alias("source_size")
        )
        weights = weights.groupBy(_null_safe_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = _with_targets(
            workspace.stage(source_sizes.join(weights, "source_key", "left")), budget
        )
        expected_copies = zeroifnull(try_divide("target", "source_size")).alias(
            "expected"
        )
        # Sorting each source by size stratifies the sample, preserving the size distribution.
        tiebreaker = xxhash64(lit(budget.seed), "row.doc_id").alias("tie")
        rows = salted_join(rows, sources, "source_key", "row_no", sizes=sources)
        order = ["size", "tie", "row", "row_no"]
        sampled = systematic_sample(
            rows.select("*", expected_copies, tiebreaker),
            "source_key",
            order,
            budget.seed,
            workspace,
        )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return sampled.select(
        "row.*", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return the mixed corpus with all input columns, replicating rows according to ``plan_mix``."""
    return replicate_rows(
        documents, plan_mix(documents, weights, budget, [row_key()]), col("copies")
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    with working_on(documents) as workspace:
        sources = documents.select(
            isnull("source").alias("unnamed"), _null_safe_source_key()
        ).distinct()
        cycle_index = (col("row_no") % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), cycle_index).alias(
            "weight"
        )
        ordered = with_row_number(sources, ["unnamed", "source_key"], workspace)
        return workspace.keep(ordered.select("source_key.source", weight))


def systematic_sample(
    df: DataFrame, group_col: str, order: Sequence[str], seed: int, workspace: Workspace
) -> DataFrame:
    """Add an integer ``copies`` column by systematic sampling on the ``expected`` copy counts.

    Within each group, ``expected`` is summed cumulatively in the given order from a random offset.
    A row gets one copy for each integer boundary its interval crosses. The cumulative sum is
    computed per range partition and offset by the totals of earlier partitions, so a group does not
    have to fit in one partition.
    """
    scaled_expected = F.round(col("expected") * _FIXED_POINT_SCALE).cast("long")
    partitioned = df.repartitionByRange(group_col, *order)
    partitioned = workspace.keep(
        partitioned.withColumns(
            {"range": spark_partition_id(), "units": scaled_expected}
        )
    )

    def sum_preceding_units(window) -> Column:
        return zeroifnull(
            F.sum("units").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    random_offset = pmod(xxhash64(lit(seed), group_col), lit(_FIXED_POINT_SCALE))
    partition_offset = random_offset + sum_preceding_units(
        Window.partitionBy(group_col).orderBy("range")
    )
    partition_offsets = (
        partitioned.groupBy(group_col, "range")
        .agg((F.sum("units") % _FIXED_POINT_SCALE).alias("units"))
        .select(group_col, "range", partition_offset.alias("shift"))
    )
    start = col("shift") + sum_preceding_units(
        Window.partitionBy(group_col, "range").orderBy(*order)
    )
    copies = call_function(
        "div", start % _FIXED_POINT_SCALE + col("units"), lit(_FIXED_POINT_SCALE)
    )
    return partitioned.join(partition_offsets, [group_col, "range"]).select(
        *df.columns, copies.alias("copies")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _with_targets(sources: DataFrame, budget: Budget) -> DataFrame:
    """Add ``target`` word counts by water-filling until the budget is met or all sources are capped."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(budget.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (budget.ratio * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_estimate
