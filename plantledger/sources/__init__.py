"""Readers and writers for Parquet datasets, scratch tables and relational databases."""
