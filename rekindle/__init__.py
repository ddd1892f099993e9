"""Score an organisation's inactive members on Spark and prioritise them for outreach."""

from rekindle.months import Month
from rekindle.operators.features import compute_features
from rekindle.plans.delivery import run_delivery
from rekindle.plans.erasure import run_erasure
from rekindle.plans.extraction import run_extraction, run_feature_build
from rekindle.plans.loading import run_source_load
from rekindle.plans.reports import run_reports
from rekindle.plans.scoring import run_backfill, run_scoring
from rekindle.plans.training import run_retraining, run_training
from rekindle.plans.validation import run_validation
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Scorecard
from rekindle.scorecard.model import Model, fit_model
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace

__all__ = [
    "DEFAULT_RULES",
    "DEFAULT_SCORECARD",
    "Model",
    "Month",
    "Rules",
    "Scorecard",
    "Sources",
    "Workspace",
    "compute_features",
    "fit_model",
    "run_backfill",
    "run_delivery",
    "run_erasure",
    "run_extraction",
    "run_feature_build",
    "run_reports",
    "run_retraining",
    "run_scoring",
    "run_source_load",
    "run_training",
    "run_validation",
]
