"""Payload schemas for topics and landing folders."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, field_names: Iterable[str]) -> StructType:
    """Prune a schema to the named fields, at any nesting depth, and their ancestors.

    Spark does not prune a decoder's schema to the fields a query uses, so jobs do it up front.
    """
    field_names = set(field_names)
    selected_fields = {}
    for field in schema:
        is_array = isinstance(field.dataType, ArrayType)
        inner_type = field.dataType.elementType if is_array else field.dataType
        if field.name in field_names:
            selected_fields[field.name] = field.dataType
        elif (
            isinstance(inner_type, StructType)
            and (pruned := prune_schema(inner_type, field_names)).fields
        ):
            selected_fields[field.name] = ArrayType(pruned) if is_array else pruned
    return record(**selected_fields)


# Field names, types and order match the JSON invoices sent by the POS terminals.
ADDRESS = record(
    AddressLine=STRING, City=STRING, State=STRING, PinCode=STRING, ContactNumber=STRING
)
LINE_ITEM_SCHEMA = record(
    ItemCode=STRING,
    ItemDescription=STRING,
    ItemPrice=DOUBLE,
    ItemQty=INT,
    TotalValue=DOUBLE,
)
INVOICE_SCHEMA = record(
    InvoiceNumber=STRING,
    CreatedTime=LONG,
    StoreID=STRING,
    PosID=STRING,
    CashierID=STRING,
    CustomerType=STRING,
    CustomerCardNo=STRING,
    TotalAmount=DOUBLE,
    NumberOfItems=INT,
    PaymentMethod=STRING,
    CGST=DOUBLE,
    SGST=DOUBLE,
    CESS=DOUBLE,
    DeliveryType=STRING,
    DeliveryAddress=ADDRESS,
    InvoiceLineItems=ArrayType(LINE_ITEM_SCHEMA),
)

# Field names, types and order match the flattened line items in the Avro and CSV topics.
FLAT_ITEM_SCHEMA = record(
    InvoiceNumber=STRING,
    CreatedTime=LONG,
    StoreID=STRING,
    PosID=STRING,
    CustomerType=STRING,
    CustomerCardNo=STRING,
    DeliveryType=STRING,
    City=STRING,
    State=STRING,
    PinCode=STRING,
    **{field.name: field.dataType for field in LINE_ITEM_SCHEMA},
)

# All possible loyalty notification fields, and the balance published per card.
NOTIFICATION_SCHEMA = record(
    InvoiceNumber=STRING,
    CustomerCardNo=STRING,
    TotalAmount=DOUBLE,
    EarnedLoyaltyPoints=DOUBLE,
)
BALANCE_SCHEMA = record(TotalPurchase=DOUBLE, AggregatedRewards=LONG)
