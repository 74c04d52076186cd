"""Schemas and readers for the retail feeds, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, TimestampType

from tillstream.schemas import DOUBLE, INT, LONG, STRING, record
from tillstream.sources.landing import UNLIMITED_FILE_AGE_OPTIONS
from tillstream.sources.topics import RECORD_SCHEMA
from tillstream.storage.files import SharedPath

_TIMESTAMP = TimestampType()

SCHEMAS = {
    "invoices": record(
        arrival_id=LONG,
        arrived_at=_TIMESTAMP,
        invoice_number=STRING,
        created_time=LONG,
        store_id=STRING,
        pos_id=STRING,
        cashier_id=STRING,
        customer_type=STRING,
        customer_card_no=STRING,
        total_amount=DOUBLE,
        number_of_items=INT,
        payment_method=STRING,
        cgst=DOUBLE,
        sgst=DOUBLE,
        cess=DOUBLE,
        delivery_type=STRING,
        delivery_address=record(
            address_line=STRING,
            city=STRING,
            state_name=STRING,
            pin_code=STRING,
            contact_number=STRING,
        ),
        line_items=ArrayType(
            record(
                item_code=STRING,
                item_description=STRING,
                item_price=DOUBLE,
                item_qty=INT,
                total_value=DOUBLE,
            )
        ),
    ),
    "payments": record(
        payment_id=LONG,
        arrived_at=_TIMESTAMP,
        invoice_number=STRING,
        paid_at=_TIMESTAMP,
        amount=DOUBLE,
        outcome=STRING,
    ),
    "invoice_files": record(
        file_name=STRING, line_no=LONG, landed_at=_TIMESTAMP, line_text=STRING
    ),
    "invoice_topic": RECORD_SCHEMA,
    "item_topic": RECORD_SCHEMA,
    "item_csv_topic": RECORD_SCHEMA,
    "reward_topic": RECORD_SCHEMA,
    "text_lines": record(received_at=_TIMESTAMP, line_text=STRING),
    "stores": record(
        store_id=STRING,
        store_name=STRING,
        store_format=STRING,
        store_city=STRING,
        store_state=STRING,
    ),
    "products": record(
        item_code=STRING, product_name=STRING, category=STRING, list_price=DOUBLE
    ),
}


def get_arrival_column(name: str) -> str:
    """Return the name of a feed's arrival time column, which is its first timestamp column."""
    return next(field.name for field in SCHEMAS[name] if field.dataType == _TIMESTAMP)


def get_feed_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, data_dir) / f"{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        str(get_feed_path(spark, data_dir, name))
    )


def read_feed_stream(path: SharedPath, name: str, **options: object) -> DataFrame:
    """Stream the Parquet file or folder at ``path`` using the schema of feed ``name``."""
    # The file source rejects a path to a single file but accepts a glob that matches it.
    glob_pattern = f"{path.path.removesuffix(path.name)}{{{path.name}}}"
    return path.spark.readStream.load(
        glob_pattern, "parquet", SCHEMAS[name], **UNLIMITED_FILE_AGE_OPTIONS | options
    )
