"""Profiles of the raw tables and the labelled panel."""
