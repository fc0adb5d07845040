"""Readers for catalog responses, order files, relational databases and table snapshots."""
