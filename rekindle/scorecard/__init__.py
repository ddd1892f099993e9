"""Engagement scorecard definition, model fitting, and scoring with a frozen model version."""
