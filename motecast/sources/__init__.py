"""Readers for the fleet's input data, from Parquet tables or raw station files."""
