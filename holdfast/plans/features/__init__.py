"""Snapshot, call and usage features."""
