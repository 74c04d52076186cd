"""Logistic regression model of how closely a card's shopping resembles that of PRIME members."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    zeroifnull,
)

from tillstream.functions.text import is_non_empty

FEATURE_COLUMNS = ["log_invoices", "delivered_share", "card_share", "mean_items"]


def build_shopping_profiles(invoices: DataFrame) -> DataFrame:
    """Compute each card's features and label (whether it has any PRIME invoice)."""

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        invoices.filter(is_non_empty("customer_card_no"))
        .groupBy("customer_card_no")
        .agg(
            (count_if(col("customer_type") == "PRIME") > 0).alias("is_prime"),
            ln(count("*")).alias("log_invoices"),
            share_where(col("delivery_type") == "HOME-DELIVERY").alias(
                "delivered_share"
            ),
            share_where(col("payment_method") == "CARD").alias("card_share"),
            avg(zeroifnull(array_size("line_items.item_qty"))).alias("mean_items"),
        )
    )


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model. ``constant`` replaces the weights if the training data had only one class."""

    weights: dict[str, float]
    intercept: float = 0.0
    constant: float | None = None

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add a ``propensity`` column to the output of ``build_shopping_profiles``."""
        if self.constant is not None:
            return profiles.withColumn("propensity", lit(self.constant))
        log_odds = self.intercept + sum(
            col(name) * w for name, w in self.weights.items()
        )
        return profiles.withColumn("propensity", 1 / (1 + exp(-log_odds)))


def fit_propensity(profiles: DataFrame, l2_penalty: float = 0.005) -> PropensityModel:
    """Minimize mean log loss plus ``l2_penalty`` times the squared weights, on unscaled features."""
    label = col("is_prime").cast("double")
    (member_share,) = profiles.agg(zeroifnull(avg(label))).first()
    if member_share in (0, 1):
        return PropensityModel({}, constant=member_share)
    training_df = profiles.select(
        label.alias("label"), array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
    )
    model = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-14, maxIter=500
    ).fit(training_df)
    return PropensityModel(
        dict(zip(FEATURE_COLUMNS, model.coefficients.toArray().tolist())),
        model.intercept,
    )
