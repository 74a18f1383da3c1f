"""Sinks: keyed tables on Parquet, time-series points, text and Parquet folders."""
