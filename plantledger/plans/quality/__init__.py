"""Data quality: rule checks on incoming and stored rows, and table profiles."""
