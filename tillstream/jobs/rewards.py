"""Jobs that maintain purchase totals and reward points per loyalty card."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    try_element_at,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.avro_codec import AvroSchema
from tillstream.functions.json_codec import to_json_object
from tillstream.jobs.flatten import start_avro_publisher
from tillstream.operators import loyalty
from tillstream.operators.decode import decode_avro
from tillstream.operators.dedup import first_per_key
from tillstream.operators.loyalty import CARD
from tillstream.schemas import BALANCE_SCHEMA, LONG, STRING, record
from tillstream.sources.topics import (
    ARRIVAL_ORDER_COLUMNS,
    LOG_APPEND_TIME,
    POSITION_COLUMNS,
    FolderTopic,
    KafkaTopic,
)
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import MERGE_MAX, MERGE_SUM, AppendTable, KeyedTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import (
    BatchId,
    BatchSink,
    MultiTableSink,
    FanoutSink,
    Sink,
    cached,
    make_cached_transform_sink,
)
from tillstream.streaming.state import read_aggregation_state

COUNTED_BALANCE = record(
    invoice_count=LONG, **{f.name: f.dataType for f in BALANCE_SCHEMA}
)
MILESTONE = record(
    level=LONG, balance=LONG, partition_id=LONG, msg_offset=LONG, InvoiceNumber=STRING
)

_REWARDS, _EXPIRY = "rewards", "reward-expiry"


def start_rewards(
    records: DataFrame,
    topic: Sink,
    schema: AvroSchema,
    run: Run,
    moved_from: SharedPath | None = None,
) -> StreamingQuery:
    """Aggregate a topic of Avro items per card, and publish the totals updated by each batch.

    To change the number of state partitions, stop the job and restart it on a new checkpoint,
    passing the old one as ``moved_from``. Totals and source offsets are migrated once, on first
    start, and the old checkpoint is not modified.
    """
    migration_table = AppendTable(run.home(_REWARDS) / "taken-over")
    initial_state = None
    if moved_from and not migration_table.head().number:
        if _has_batches(run.checkpoint, "offsets"):
            raise ValueError(f"{run.checkpoint} is in use, so no job can move there")
        migration_table.write(_read_rewards_state(moved_from))
    if migration_table.head().number:
        records = _unread(
            records, migration_table.read().filter(isnotnull("partition_id"))
        )
        initial_state = migration_table.read_stream(loyalty.PORTABLE_STATE_SCHEMA)
    totals = loyalty.aggregate_portable_rewards(
        _decode_reward_items(records, schema), initial_state
    )
    return run.start(_REWARDS, loyalty.balance_records(totals), topic, "update")


def read_reward_totals(checkpoint: SharedPath) -> DataFrame:
    """Read the per-card totals from a ``start_rewards`` checkpoint."""
    return (
        _read_rewards_state(checkpoint)
        .filter(isnull("partition_id"))
        .select(CARD, *BALANCE_SCHEMA.names)
    )


def start_reward_chain(
    records: DataFrame,
    item_topic: FolderTopic | KafkaTopic,
    reward_topic: Sink,
    schema: AvroSchema,
    run: Run,
) -> list[StreamingQuery]:
    """Publish JSON invoices as Avro items, then compute reward totals from the item topic alone."""
    item_records = item_topic.subscribe(run.home(_REWARDS), "earliest")
    return run.start_chain(
        lambda: start_avro_publisher(records, item_topic, schema, run),
        lambda: start_rewards(item_records, reward_topic, schema, run),
    )


def start_deduplicated_rewards(
    records: DataFrame, topic: Sink, run: Run
) -> list[StreamingQuery]:
    """Publish reward totals, counting only the first record for each invoice number.

    Spark allows one aggregation per query in update mode, so a second query computes the totals.
    """
    query_name = "deduplicated-rewards"
    deduplicated = first_per_key(
        loyalty.compute_invoice_rewards(records), "InvoiceNumber", ARRIVAL_ORDER_COLUMNS
    )
    staging_table = AppendTable(run.home(query_name) / "first-invoices")
    totals = loyalty.aggregate_invoice_rewards(
        staging_table.read_stream(deduplicated.schema)
    )
    output_records = loyalty.balance_records(totals, COUNTED_BALANCE.names)
    return run.start_chain(
        lambda: run.start(
            "first-invoices", deduplicated.filter("earns"), staging_table, "update"
        ),
        lambda: run.start(query_name, output_records, topic, "update"),
    )


def balance_table(path: SharedPath) -> KeyedTable:
    return KeyedTable(path, [CARD])


def start_balance_upsert(
    records: DataFrame, balances: KeyedTable, rejects: BatchSink, run: Run
) -> StreamingQuery:
    """Upsert a topic of balances into a table. Deleted cards remain as ``closed`` tombstones."""

    def select_invalid(updates: DataFrame) -> DataFrame:
        return updates.filter("NOT usable").select(
            *POSITION_COLUMNS, "msg_key", "msg_value"
        )

    sink = FanoutSink((select_invalid, rejects), (loyalty.last_balances, balances))
    return run.start("balance-upsert", loyalty.decode_balance_updates(records), sink)


def open_balances(balances: KeyedTable) -> DataFrame:
    """Return the current balance of every card that has not been closed."""
    open_cards = balances.read().filter("NOT closed")
    return open_cards.select(
        CARD, *BALANCE_SCHEMA.names, col("appended_at").alias("updated_at")
    )


def period_table(path: SharedPath) -> KeyedTable:
    """Return a balance table with flags for ``carried`` over and ``active`` in this period."""
    merge_rules = dict.fromkeys(BALANCE_SCHEMA.names, MERGE_SUM) | dict.fromkeys(
        ["carried", "active"], MERGE_MAX
    )
    return KeyedTable(path, [CARD], merge_rules)


def load_opening_balances(balance_log: DataFrame, period: KeyedTable) -> None:
    """Initialize a period from the previous period's balance records. Idempotent."""
    opening_balances = loyalty.last_balances(
        loyalty.decode_balance_updates(balance_log)
    ).filter("NOT closed")
    period.write(
        _to_period_rows(opening_balances, carried=True), BatchId("opening-balances", 0)
    )


def start_balance_merge(
    records: DataFrame, period: KeyedTable, schema: AvroSchema, run: Run
) -> StreamingQuery:
    """Add the rewards from each batch of Avro items to the period's balances."""

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return _to_period_rows(loyalty.aggregate_rewards(batch_df), carried=False)

    items = loyalty.card_items(_decode_reward_items(records, schema))
    return run.start("balance-merge", items, FanoutSink((compute_deltas, period)))


def start_expiry(
    records: DataFrame, lapsed: Sink, schema: AvroSchema, run: Run
) -> StreamingQuery:
    """Keep each balance in state while its card is active, and emit it when it expires."""
    return run.start(
        _EXPIRY,
        loyalty.sessionize_balances(_decode_reward_items(records, schema)),
        lapsed,
    )


def read_active_balances(run: Run) -> DataFrame:
    """Read the unexpired balances from the ``start_expiry`` checkpoint."""
    aggregates = {"opened_at": "min", "last_at": "max"} | dict.fromkeys(
        BALANCE_SCHEMA.names, "sum"
    )
    state = read_aggregation_state(run.checkpoint / _EXPIRY, aggregates)
    return state.select(CARD, *aggregates).fillna(0, BALANCE_SCHEMA.names)


def start_milestones(
    records: DataFrame, topic: BatchSink, schema: AvroSchema, run: Run
) -> list[StreamingQuery]:
    """Publish a record each time a card's points first reach a new multiple of 1,000.

    The first query pre-aggregates each batch into chunks, so that high-volume cards scale. The
    second keeps each card's balance in state and only has to process one row per chunk.
    """
    query_name = "reward-milestones"
    chunk_table = AppendTable(run.home(query_name) / "stretches")

    def summarize_batch(running_points: DataFrame, batch_number: int) -> DataFrame:
        return loyalty.summarize_chunks(running_points).withColumn(
            "batch", lit(batch_number).cast(LONG)
        )

    def write_chunks(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df), cached(
            loyalty.compute_running_points(batch_df)
        ) as running_points:
            chunk_table.write(
                summarize_batch(running_points, batch_id.number), batch_id
            )

    def to_milestone_records(chunks: DataFrame) -> DataFrame:
        value = to_json_object(*MILESTONE.names).alias("value")
        return loyalty.milestones(chunks).select(col(CARD).alias("key"), value)

    items = loyalty.card_items(_decode_reward_items(records, schema, ["InvoiceNumber"]))
    points = (
        zeroifnull(loyalty.item_points(col("TotalValue"))).cast(LONG).alias("points")
    )
    earned_points = items.select(CARD, *ARRIVAL_ORDER_COLUMNS, "InvoiceNumber", points)
    chunk_schema = summarize_batch(
        loyalty.compute_running_points(earned_points), 0
    ).schema
    chunks_with_balances = loyalty.with_opening_balances(
        chunk_table.read_stream(chunk_schema)
    )
    return run.start_chain(
        lambda: run.start(
            "point-stretches",
            earned_points,
            MultiTableSink(write_chunks, last=chunk_table),
        ),
        lambda: run.start(
            query_name,
            chunks_with_balances,
            make_cached_transform_sink(to_milestone_records, topic),
        ),
    )


def _has_batches(checkpoint: SharedPath, log: str) -> bool:
    return bool((checkpoint / _REWARDS / log).last_name("[0-9]*"))


def _read_rewards_state(checkpoint: SharedPath) -> DataFrame:
    if not (checkpoint / _REWARDS).exists():
        raise FileNotFoundError(f"{checkpoint} is no checkpoint of the rewards job")
    if not _has_batches(checkpoint, "commits"):
        return checkpoint.spark.createDataFrame([], loyalty.PORTABLE_STATE_SCHEMA)
    return read_aggregation_state(
        checkpoint / _REWARDS, loyalty.PORTABLE_STATE_AGGREGATES
    )


def _unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records past their partition's last consumed timestamp or offset."""
    position_rows = positions.select(
        "partition_id", unix_micros("as_of"), "last_offset"
    ).collect()
    if not position_rows:
        return records
    positions_json = json.dumps(
        {partition: position for partition, *position in position_rows}
    )
    last_position = try_element_at(
        from_json(lit(positions_json), "map<string, array<long>>"),
        col("partition_id").cast("string"),
    )
    is_unread = (unix_micros("appended_at") > last_position[0]) | (
        col("msg_offset") > last_position[1]
    )
    # With log-append timestamps, this predicate lets the scan skip old files using their statistics.
    min_timestamp = timestamp_micros(lit(min(micros for _, micros, _ in position_rows)))
    pruning_filter = (col("timestamp_type") != LOG_APPEND_TIME) | (
        col("appended_at") >= min_timestamp
    )
    return records.filter(pruning_filter & (last_position.isNull() | is_unread))


def _to_period_rows(balances: DataFrame, carried: bool) -> DataFrame:
    flags = {"carried": lit(carried), "active": lit(not carried)}
    return (
        balances.select(CARD, *BALANCE_SCHEMA.names)
        .fillna(0, BALANCE_SCHEMA.names)
        .withColumns(flags)
    )


def _decode_reward_items(
    records: DataFrame, schema: AvroSchema, also: Sequence[str] = ()
) -> DataFrame:
    fields = [*loyalty.REWARD_FIELDS, *also]
    return decode_avro(records, schema, schema.only(fields)).select(
        *ARRIVAL_ORDER_COLUMNS, *fields
    )
