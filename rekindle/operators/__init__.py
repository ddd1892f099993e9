"""DataFrame transformations, one module per source, plus exact statistics for model fitting."""
