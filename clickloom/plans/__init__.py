"""Restartable multi-stage pipelines that write their results to a directory."""
