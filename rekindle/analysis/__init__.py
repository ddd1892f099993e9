"""Supporting analyses for source data quality, member lifecycle and model monitoring."""
