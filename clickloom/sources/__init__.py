"""Readers and writers for click logs, CSV files, feature sets and incremental tables."""
