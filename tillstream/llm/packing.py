"""Hierarchical packing of documents into training sequences of several context sizes."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillstream.llm.corpus import PassthroughColumns, carried, text_or_empty, working_on
from tillstream.llm.packing_plan import PlacementRange, Schedule, Tiers, plan_packing
from tillstream.llm.tokens import ID_BYTES, tokenize_to_chunks
from tillstream.operators.ranking import with_row_number


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Tiers = Tiers(),
    seed: int = 0,
    carry: PassthroughColumns = (),
) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning one row per document piece.

    ``doc_tokens`` counts a document's tokens, including the trailing ``eos_id``. A piece holds
    ``length`` tokens from position ``start``, stored as little-endian 32-bit ``ids``. It is placed
    at ``offset`` in sequence ``sequence_id``, which has context size ``window`` and is assigned to
    a ``device`` and a training ``step``.

    Each document goes to the smallest tier that fits it. Longer documents are first chunked to the
    largest window. Gaps are filled with whole documents from shorter tiers. A few documents are
    split only where none fits, so that all sequences but one are exactly full. Each step uses a
    single tier, with attention cost roughly balanced across devices.

    Null or empty text is tokenized as just ``eos_id``. Every row is packed, including duplicates and
    null ids, and ``row_no`` distinguishes their pieces. Apart from that column, the result is
    deterministic for the same rows and ``seed``. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    with working_on(documents) as workspace:
        items = _tokenize_and_chunk(
            documents, tokenizer_path, eos_id, tiers.windows[-1], seed, carry
        )
        items = workspace.keep(items, compression="zstd")
        # Safe on the driver: the histogram and plan have at most a few rows per length up to the window.
        placements, schedules = plan_packing(
            dict(items.groupBy("length").count().collect()), tiers
        )
        sort_cols = ["length", "draw", "item"]
        ranked_items = with_row_number(items.select(sort_cols), sort_cols, workspace)
        pieces = _split_into_pieces(
            ranked_items, _make_broadcast_df(spark, PlacementRange, placements)
        )
        pieces = workspace.keep(
            _assign_training_steps(
                pieces, _make_broadcast_df(spark, Schedule, schedules), tiers
            )
        )
    ids = substring("ids", col("skip") * ID_BYTES + 1, col("taken") * ID_BYTES)
    return items.join(pieces.hint("shuffle_hash"), "item").select(
        "row.*",
        (col("start") + col("skip")).alias("start"),
        col("taken").alias("length"),
        ids.alias("ids"),
        *("doc_tokens", "sequence_id", "offset", "window", "step", "device", "row_no"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence for a data loader, with concatenated ``ids`` and piece ``lengths``."""
    keys = ["sequence_id", "window", "step", "device"]
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy(keys).agg(parts)
    return sequences.select(
        *keys, ids.alias("ids"), col("parts.length").alias("lengths")
    )


def _tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    seed: int,
    carry: PassthroughColumns,
) -> DataFrame:
    chunks = tokenize_to_chunks(
        documents.sparkSession, text_or_empty(), tokenizer_path, eos_id, max_length
    )
    tokenized = documents.select(carried(carry), chunks.alias("chunks")).selectExpr(
        "*",
        "monotonically_increasing_id() AS row_no",
        f"(size(chunks) - 1L) * {max_length} + length(element_at(chunks, -1)) DIV {ID_BYTES}"
        " AS doc_tokens",
    )
    return tokenized.select(
        "row", "row_no", "doc_tokens", posexplode_outer("chunks").alias("chunk", "ids")
    ).withColumns(
        {
            "item": monotonically_increasing_id(),
            "start": col("chunk").cast("long") * max_length,
            "length": expr(f"length(ids) DIV {ID_BYTES}"),
            "draw": xxhash64(lit(seed), "row.doc_id", "chunk", "ids"),
        }
    )


def _make_broadcast_df(
    spark: SparkSession, row_type: type[NamedTuple], rows: Sequence[NamedTuple]
) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in row_type._fields])
    table = pa.Table.from_pylist([row._asdict() for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def _split_into_pieces(ranked_items: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each piece's ``item``, token offset (``skip``), length (``taken``) and sequence position."""
    return (
        ranked_items.withColumn("item_begin", col("row_no") * col("length"))
        .join(placements, "length")
        .filter("item_begin < end AND item_begin + length > begin")
        .selectExpr(
            "*",
            "greatest(item_begin, begin) - origin AS head",
            "least(item_begin + length, end) - origin AS tail",
        )
        .selectExpr(
            "*", "explode(sequence(head DIV cell, (tail - 1) DIV cell)) AS cell_no"
        )
        .selectExpr("*", "greatest(head, cell_no * cell) AS piece_head")
        .selectExpr(
            "item",
            "origin + piece_head - item_begin AS skip",
            "least(tail, (cell_no + 1) * cell) - piece_head AS taken",
            "first_sequence + cell_no % sequences AS sequence_id",
            "first_offset + cell_no DIV sequences * cell + piece_head % cell AS offset",
            "window",
        )
    )


def _assign_training_steps(
    pieces: DataFrame, schedules: DataFrame, tiers: Tiers
) -> DataFrame:
    """Assign each tier's sequences to (step, device) slots in snake order, highest cost first."""
    num_slots = col("steps") * tiers.devices
    cycle_position = (col("sequence_id") - col("tier_start")) % (2 * num_slots)
    slot = least(cycle_position, 2 * num_slots - 1 - cycle_position)
    return pieces.join(schedules, "window").select(
        *pieces.columns,
        (col("first_step") + slot % col("steps")).alias("step"),
        call_function("div", slot, col("steps")).alias("device"),
    )
