"""Customer analytics derived from invoices and loyalty cards."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import models
from tillstream.operators.forecast import forecast_demand
from tillstream.operators.households import assign_households
from tillstream.sources.feeds import read_feed
from tillstream.storage.workspace import Workspace


def card_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into households: connected components over shared addresses and phone numbers.

    This allows one mailing per household. A delivery address or contact number on more than twenty
    cards is ignored as a placeholder. The household ID is its lowest card number, and an unlinked
    card forms its own household.
    """
    with Workspace(spark) as workspace:
        return workspace.keep(
            assign_households(read_feed(spark, data_dir, "invoices"), workspace)
        )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's RFM features and assign it to one of five customer segments.

    Campaigns can then target regulars, big spenders and lapsed customers separately. The scaling
    parameters and centroids are saved to ``segments.json`` for assigning new cards.
    """
    with Workspace(spark) as workspace:
        invoices = read_feed(spark, data_dir, "invoices")
        return models.train_segments(
            invoices, workspace.output("segments.json"), workspace
        )


def prime_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card from 0 to 1 by how closely its purchases resemble those of PRIME members.

    High-scoring non-members are candidates for an invitation. The model is saved to
    ``propensity.json`` for scoring new cards.
    """
    with Workspace(spark) as workspace:
        invoices = read_feed(spark, data_dir, "invoices")
        scored = models.train_propensity(
            invoices, workspace.output("propensity.json"), workspace
        )
        return scored.select("customer_card_no", "is_prime", "propensity")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items for each card that it has not yet purchased.

    The last week is held out from training. The number of recommendations purchased in that week
    is saved to ``hits.json``, along with the same metric for a popularity baseline.
    """
    with Workspace(spark) as workspace:
        invoices = read_feed(spark, data_dir, "invoices")
        return models.recommend_items(
            invoices, workspace.output("hits.json"), workspace
        )


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily invoice count for the next seven days.

    Intended for staff planning. The forecast extrapolates the store's own trend and weekend effect
    in daily arrivals, and is never negative.
    """
    return forecast_demand(read_feed(spark, data_dir, "invoices"))
