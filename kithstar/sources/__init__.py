"""Readers and writers for text exports, Parquet tables, keyed stores and scratch space."""
