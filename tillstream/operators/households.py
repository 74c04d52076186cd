"""Group loyalty cards into households by shared address or contact number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from tillstream.functions.text import is_non_empty
from tillstream.operators.graph import connected_components
from tillstream.storage.workspace import Workspace


def assign_households(
    invoices: DataFrame, workspace: Workspace, max_cards: int = 20
) -> DataFrame:
    """Return each card with its ``household`` (its lowest card number) and the household's size.

    An address or contact number shared by more than ``max_cards`` cards is treated as a placeholder
    and ignored.
    """
    contact_key = when(is_non_empty("contact_number"), array("contact_number"))
    address_key = when(
        is_non_empty("address_line") & is_non_empty("pin_code"),
        array("address_line", "pin_code"),
    )
    card_uses = invoices.filter(is_non_empty("customer_card_no")).select(
        col("customer_card_no").alias("node"), "delivery_address.*"
    )
    match_key = explode(array(contact_key, address_key)).alias("mark")
    card_keys = card_uses.select("node", match_key).dropna().distinct()

    # Link each card to the lowest card with the same match key to avoid generating all pairs.
    anchors = (
        card_keys.groupBy("mark")
        .agg(F.min("node").alias("first"), count("*").alias("cards"))
        .filter(col("cards").between(2, max_cards))
    )
    edges = card_keys.join(anchors, "mark").filter("first != node")
    components = connected_components(
        edges.select("first", col("node").alias("second")), workspace
    )

    households = components.groupBy("leader").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    cards = (
        card_uses.select("node")
        .distinct()
        .join(components.join(households, "leader"), "node", "left")
    )
    return cards.select(
        col("node").alias("customer_card_no"),
        coalesce("name", "node").alias("household"),
        coalesce("size", lit(1)).alias("household_size"),
    )
