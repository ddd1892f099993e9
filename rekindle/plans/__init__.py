"""Schedulable pipeline jobs: extraction, feature building, training, reporting, scoring and delivery."""
