"""Batch jobs that train models on stored invoices, persist them, and run inference."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillstream.operators import recommendations
from tillstream.operators.propensity import (
    PropensityModel,
    fit_propensity,
    build_shopping_profiles,
)
from tillstream.operators.segments import (
    SegmentModel,
    compute_rfm_features,
    fit_segments,
)
from tillstream.sources.replay import is_in_last_week
from tillstream.storage.files import SharedPath
from tillstream.storage.workspace import Workspace

logger = logging.getLogger(__name__)


def train_segments(
    invoices: DataFrame, model: SharedPath, workspace: Workspace
) -> DataFrame:
    """Fit five customer segments, save the model to a new file, and return each card's segment."""
    rfm_features = workspace.keep(compute_rfm_features(invoices))
    segment_model = fit_segments(rfm_features, workspace)
    model.write_json(asdict(segment_model))
    return segment_model.assign(rfm_features)


def assign_segments(invoices: DataFrame, model: SharedPath) -> DataFrame:
    """Assign each card in ``invoices`` to a segment using a saved model."""
    return SegmentModel(**model.read_json()).assign(compute_rfm_features(invoices))


def train_propensity(
    invoices: DataFrame, model: SharedPath, workspace: Workspace
) -> DataFrame:
    """Fit a membership propensity model, save it to a new file, and score every card."""
    profiles = workspace.keep(build_shopping_profiles(invoices))
    propensity_model = fit_propensity(profiles)
    model.write_json(asdict(propensity_model))
    return propensity_model.score(profiles)


def score_propensity(invoices: DataFrame, model: SharedPath) -> DataFrame:
    """Score each card in ``invoices`` using a saved propensity model."""
    return PropensityModel(**model.read_json()).score(build_shopping_profiles(invoices))


def recommend_items(
    invoices: DataFrame, report: SharedPath, workspace: Workspace
) -> DataFrame:
    """Recommend five new items per card, holding out the last week for evaluation.

    Writes a new file at ``report`` with the number of recommendations purchased in the holdout
    week, for both the model and a popularity baseline.
    """
    is_holdout = is_in_last_week(invoices, "arrived_at")
    train_purchases = workspace.stage(
        recommendations.get_distinct_purchases(invoices.filter(~is_holdout))
    )
    model_recs = baseline_recs = recommendations.recommend_popular_items(
        train_purchases, workspace
    )
    if not train_purchases.isEmpty():
        latent_factors = recommendations.fit_latent_factors(train_purchases, workspace)
        model_recs = recommendations.suggestions(train_purchases, *latent_factors)
    model_recs = workspace.keep(model_recs)

    holdout_purchases = recommendations.get_distinct_purchases(
        invoices.filter(is_holdout)
    )
    hits = recommendations.hits(
        {"model": model_recs, "popular": baseline_recs}, holdout_purchases
    )
    report.write_json(hits)
    logger.info("suggestions bought in the held-out week: %s", hits)
    return model_recs
