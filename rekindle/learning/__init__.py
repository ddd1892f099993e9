"""Challenger models for the manually configured scorecard, trained on member data and outcomes."""
