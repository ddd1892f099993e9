"""Streaming jobs that apply the batch operators to incoming files, without waiting for the monthly run."""
