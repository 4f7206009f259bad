"""Structured Streaming jobs for incoming click files, the click feed and download reports."""
