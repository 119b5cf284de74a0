"""Analysis jobs: traceability across recipes and crews, batch statistics, and model fitting."""
