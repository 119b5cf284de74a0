"""Standard reports on recipes, staff and production."""
