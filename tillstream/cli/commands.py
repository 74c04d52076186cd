"""Registry of CLI commands and their jobs. Options map to job parameters by position."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tillstream.cli.options import (
    APPEND_TABLE,
    AVRO,
    FILES_PER_BATCH,
    HOT_INVOICE_NUMBERS,
    INVOICES,
    JSON_FILES,
    JSON_TABLE,
    LANDING,
    LINES,
    PARQUET_FILES,
    PAYMENTS,
    RECORDS,
    ROUTE_TOPICS,
    SNAPSHOT_TABLE,
    START,
    TOPIC,
    TOPIC_END_OFFSETS,
    Context,
    Option,
    path_option,
    parquet_stream_option,
    keyed,
    minutes_option,
    allow_console,
    optional_setting,
    stored,
)
from tillstream.jobs import (
    alerts,
    capacity,
    flatten,
    intake,
    models,
    notifications,
    payments,
    rewards,
    sales,
    summaries,
    versions,
    words,
)
from tillstream.operators.corrections import daily_sales
from tillstream.operators.sketches import rolling_item_reach
from tillstream.operators.words import rising_words
from tillstream.sources.landing import LandingFolder
from tillstream.storage.tables import read_output
from tillstream.storage.workspace import Workspace


class Command:
    """A job and its CLI options. The ``run`` and ``workspace`` parameters are injected."""

    def __init__(self, job: Callable, **options: Option):
        self.job, self.options = job, options
        signature = inspect.signature(job)
        self.is_streaming = "run" in signature.parameters
        self.returns_rows = signature.return_annotation is DataFrame
        self._needs_workspace = "workspace" in signature.parameters
        self._parameters = [
            p for p in signature.parameters if p not in ("run", "workspace")
        ]

    def __call__(self, context: Context, raw_args: Mapping[str, str | None]):
        job_kwargs = {
            parameter: option.open(context, raw_args[name])
            for parameter, (name, option) in zip(self._parameters, self.options.items())
            if raw_args[name] is not None
        }
        if self.is_streaming:
            return self.job(**job_kwargs, run=context.run)
        if not self._needs_workspace:
            return self.job(**job_kwargs)
        with Workspace(context.spark) as workspace:
            return self.job(**job_kwargs, workspace=workspace)


def _upstream_table_option(command_name: str) -> Option:
    return path_option(f"table that '{command_name}' writes", read_output)


_TOPIC_OUTPUT = allow_console(TOPIC)
_DECODED_OUTPUT = path_option(
    "folder of Parquet files, broken values apart", intake.decoded_table
)
_DAILY_ITEMS_OUTPUT = path_option(
    "table of flat items by day of sale", flatten.daily_item_table
)
_INVOICE_HISTORY = stored("invoices")
_MASTER_DATA = {"stores": stored("stores"), "products": stored("products")}
_INVOICE_PAYMENT_STREAMS = {"invoices": INVOICES, "payments": PAYMENTS}
_NEW_MODEL = path_option("new file for the model")
_MODEL = path_option("file of a trained model")

COMMANDS = {
    # Line items.
    "flatten-files": Command(
        flatten.start_file_flatten,
        source=LANDING,
        output=JSON_TABLE,
        files_per_batch=FILES_PER_BATCH,
    ),
    "serve-landing": Command(
        flatten.start_landing_service,
        source=LANDING,
        output=JSON_TABLE,
        files_per_batch=FILES_PER_BATCH,
    ),
    "flatten-topic": Command(
        flatten.start_topic_flatten, source=RECORDS, output=JSON_FILES
    ),
    "flatten-watched": Command(
        flatten.start_watched_flatten,
        source=RECORDS,
        output=JSON_TABLE,
        log=APPEND_TABLE,
        ends=TOPIC_END_OFFSETS,
    ),
    "flatten-daily": Command(
        flatten.start_daily_flatten, source=RECORDS, output=_DAILY_ITEMS_OUTPUT
    ),
    "compact-items": Command(
        flatten.compact_items,
        table=_DAILY_ITEMS_OUTPUT,
        rows_per_file=optional_setting(
            "N", "most rows in a file (default: 100000)", int
        ),
    ),
    "publish-avro": Command(
        flatten.start_avro_publisher, source=RECORDS, output=_TOPIC_OUTPUT, schema=AVRO
    ),
    "publish-csv": Command(
        flatten.start_csv_publisher, source=INVOICES, output=_TOPIC_OUTPUT
    ),
    "publish-invoices": Command(
        flatten.publish_invoices, source=_INVOICE_HISTORY, output=TOPIC
    ),
    "union-items": Command(
        flatten.start_item_union,
        json=RECORDS,
        avro=RECORDS,
        csv=RECORDS,
        output=PARQUET_FILES,
        schema=AVRO,
    ),
    "enrich-items": Command(
        flatten.start_enrichment, source=INVOICES, **_MASTER_DATA, output=PARQUET_FILES
    ),
    "load-items": Command(
        flatten.start_item_load,
        source=INVOICES,
        output=path_option(
            "folder of Parquet files by day of sale", flatten.item_table
        ),
    ),
    # Notifications.
    "notify": Command(
        notifications.start_notifications, source=RECORDS, output=_TOPIC_OUTPUT
    ),
    "notify-instantly": Command(
        notifications.start_instant_notifications,
        source=TOPIC,
        output=TOPIC,
        start=START,
    ),
    "notify-and-flatten": Command(
        notifications.start_notify_and_flatten,
        source=RECORDS,
        output=_TOPIC_OUTPUT,
        items=JSON_FILES,
    ),
    "notify-and-flatten-shared": Command(
        notifications.start_shared_notify_and_flatten,
        source=RECORDS,
        output=TOPIC,
        items=APPEND_TABLE,
    ),
    "store-notifications": Command(
        notifications.start_notification_store, source=RECORDS, output=APPEND_TABLE
    ),
    # Rewards.
    "rewards": Command(
        rewards.start_rewards,
        source=RECORDS,
        output=_TOPIC_OUTPUT,
        schema=AVRO,
        moved_from=replace(
            path_option("old checkpoint to take over from"), required=False
        ),
    ),
    "reward-chain": Command(
        rewards.start_reward_chain,
        source=RECORDS,
        items=TOPIC,
        output=_TOPIC_OUTPUT,
        schema=AVRO,
    ),
    "rewards-deduplicated": Command(
        rewards.start_deduplicated_rewards, source=RECORDS, output=_TOPIC_OUTPUT
    ),
    "upsert-balances": Command(
        rewards.start_balance_upsert,
        source=RECORDS,
        output=keyed(rewards.balance_table),
        rejects=APPEND_TABLE,
    ),
    "read-balances": Command(
        rewards.open_balances, source=keyed(rewards.balance_table)
    ),
    "open-period": Command(
        rewards.load_opening_balances,
        source=stored("reward_topic"),
        output=keyed(rewards.period_table),
    ),
    "merge-balances": Command(
        rewards.start_balance_merge,
        source=RECORDS,
        output=keyed(rewards.period_table),
        schema=AVRO,
    ),
    "expire-balances": Command(
        rewards.start_expiry, source=RECORDS, output=PARQUET_FILES, schema=AVRO
    ),
    "milestones": Command(
        rewards.start_milestones, source=RECORDS, output=TOPIC, schema=AVRO
    ),
    # Ingestion.
    "decode-invoices": Command(
        intake.start_invoice_decoder, source=RECORDS, output=PARQUET_FILES
    ),
    "decode-avro": Command(
        intake.start_avro_decoder, source=RECORDS, output=_DECODED_OUTPUT, schema=AVRO
    ),
    "decode-csv": Command(
        intake.start_csv_decoder, source=RECORDS, output=_DECODED_OUTPUT
    ),
    "tail-invoices": Command(
        intake.start_invoice_tail, source=TOPIC, output=PARQUET_FILES, start=START
    ),
    "quarantine": Command(
        intake.start_quarantine,
        source=RECORDS,
        output=APPEND_TABLE,
        rejects=APPEND_TABLE,
    ),
    "repair-drift": Command(
        intake.start_drift_repair, source=RECORDS, output=PARQUET_FILES
    ),
    "route": Command(intake.start_router, source=RECORDS, output=ROUTE_TOPICS),
    "rekey": Command(
        intake.start_rekey,
        source=RECORDS,
        output=TOPIC,
        partitions=optional_setting(
            "N", "partitions, fixed at the first start (default: 4)", int
        ),
    ),
    "file-ledger": Command(
        intake.start_ledger,
        source=LANDING,
        output=keyed(intake.ledger_table),
        rejects=APPEND_TABLE,
        files_per_batch=FILES_PER_BATCH,
    ),
    "audit-clocks": Command(
        intake.start_clock_audit, source=INVOICES, output=keyed(intake.till_table)
    ),
    "infer-schema": Command(
        intake.save_inferred_schema,
        source=path_option(
            "folder of JSON-lines files", lambda path: LandingFolder(path).read()
        ),
        schema=SNAPSHOT_TABLE,
    ),
    # Deduplication and corrections.
    "dedup": Command(versions.start_dedup, source=INVOICES, output=APPEND_TABLE),
    "dedup-recent": Command(
        versions.start_horizon_dedup,
        source=INVOICES,
        output=APPEND_TABLE,
        horizon=minutes_option("how long to remember a number (default: 60)"),
    ),
    "upsert-invoices": Command(
        versions.start_invoice_upsert,
        source=INVOICES,
        output=keyed(versions.version_table),
        rejects=APPEND_TABLE,
    ),
    "corrected-sales": Command(
        versions.start_corrected_sales,
        source=INVOICES,
        output=keyed(versions.booked_sales_table),
    ),
    "read-corrected-sales": Command(
        daily_sales, source=_upstream_table_option("corrected-sales")
    ),
    # Payments.
    "pair-payments": Command(
        payments.start_pairing,
        **_INVOICE_PAYMENT_STREAMS,
        output=PARQUET_FILES,
        hot=HOT_INVOICE_NUMBERS,
    ),
    "match-payments": Command(
        payments.start_matching,
        **_INVOICE_PAYMENT_STREAMS,
        output=PARQUET_FILES,
        hot=HOT_INVOICE_NUMBERS,
    ),
    "report-unmatched": Command(
        payments.start_unmatched_report, **_INVOICE_PAYMENT_STREAMS, output=APPEND_TABLE
    ),
    "decline-rates": Command(
        payments.start_decline_rates, **_INVOICE_PAYMENT_STREAMS, output=APPEND_TABLE
    ),
    "publish-payments": Command(
        payments.start_payment_publisher, source=PAYMENTS, output=_TOPIC_OUTPUT
    ),
    # Sales.
    "leaderboard": Command(
        sales.start_leaderboard, source=INVOICES, output=SNAPSHOT_TABLE
    ),
    "store-windows": Command(
        sales.start_store_windows,
        source=INVOICES,
        output=PARQUET_FILES,
        length=minutes_option("length of a window (default: 15)"),
        slide=minutes_option(
            "time between the starts of windows (default: their length)"
        ),
    ),
    "card-sessions": Command(
        sales.start_card_sessions, source=INVOICES, output=PARQUET_FILES
    ),
    "closed-hours": Command(
        sales.start_closed_hours, source=INVOICES, output=APPEND_TABLE
    ),
    "daily-rollup": Command(
        sales.start_daily_rollup,
        source=INVOICES,
        hours=APPEND_TABLE,
        output=keyed(sales.daily_table),
    ),
    "live-totals": Command(
        sales.start_live_totals,
        source=INVOICES,
        output=keyed(sales.live_totals_table),
        late=APPEND_TABLE,
        rejects=APPEND_TABLE,
    ),
    "merge-late": Command(
        sales.merge_late_invoices,
        source=APPEND_TABLE,
        output=keyed(sales.live_totals_table),
    ),
    "read-live-totals": Command(
        sales.merged_totals, source=keyed(sales.live_totals_table)
    ),
    "best-sellers": Command(
        sales.start_best_sellers, source=INVOICES, output=keyed(sales.best_seller_table)
    ),
    "category-sales": Command(
        sales.rebuild_category_sales,
        files=stored("invoice_files"),
        topic=stored("invoice_topic"),
        **_MASTER_DATA,
        output=path_option(
            "table by day of sale, replaced as a whole", sales.category_table
        ),
    ),
    "count-cards": Command(
        summaries.start_card_counts,
        source=INVOICES,
        output=keyed(summaries.store_day_table),
    ),
    "basket-quantiles": Command(
        summaries.start_basket_quantiles,
        source=INVOICES,
        output=keyed(summaries.store_table),
    ),
    "daily-reach": Command(
        summaries.rebuild_daily_reach, source=_INVOICE_HISTORY, output=SNAPSHOT_TABLE
    ),
    "read-reach": Command(
        rolling_item_reach,
        source=_upstream_table_option("daily-reach"),
        days=optional_setting("N", "days to look back (default: 7)", int),
    ),
    # Alerts.
    "card-reuse": Command(
        alerts.start_card_reuse_alerts, source=INVOICES, output=APPEND_TABLE
    ),
    "watch-tills": Command(
        alerts.start_till_watch,
        source=INVOICES,
        output=allow_console(keyed(alerts.silence_table)),
    ),
    "learn-amounts": Command(
        alerts.learn_usual_amounts, source=_INVOICE_HISTORY, output=SNAPSHOT_TABLE
    ),
    "score-amounts": Command(
        alerts.start_amount_scoring,
        source=INVOICES,
        usual=SNAPSHOT_TABLE,
        output=APPEND_TABLE,
        alerts=TOPIC,
    ),
    # Word counts.
    "word-count": Command(
        words.start_word_count, source=LINES, output=allow_console(SNAPSHOT_TABLE)
    ),
    "daily-words": Command(
        words.start_daily_word_count,
        source=parquet_stream_option("text_lines"),
        output=keyed(words.daily_words_table),
    ),
    "read-trends": Command(rising_words, source=_upstream_table_option("daily-words")),
    "frequent-words": Command(
        words.start_frequent_words, source=LINES, output=SNAPSHOT_TABLE
    ),
    # ML models and capacity planning.
    "train-segments": Command(
        models.train_segments, source=_INVOICE_HISTORY, model=_NEW_MODEL
    ),
    "assign-segments": Command(
        models.assign_segments, source=_INVOICE_HISTORY, model=_MODEL
    ),
    "train-propensity": Command(
        models.train_propensity, source=_INVOICE_HISTORY, model=_NEW_MODEL
    ),
    "score-propensity": Command(
        models.score_propensity, source=_INVOICE_HISTORY, model=_MODEL
    ),
    "recommend": Command(
        models.recommend_items,
        source=_INVOICE_HISTORY,
        report=path_option("new file for the hit counts"),
    ),
    "load-test": Command(
        capacity.load_test,
        source=stored("invoice_topic"),
        rates=optional_setting(
            "N,N",
            "records per second (default: search)",
            lambda text: [*map(int, text.split(","))],
        ),
        seconds=optional_setting("N", "length of a trial (default: 60)", int),
        max_delay=optional_setting(
            "SECONDS", "longest that a record may wait (default: 10)", float
        ),
    ),
}
