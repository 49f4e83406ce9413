"""Predictive strength, stability and redundancy of features."""
