"""Loading, validating and labelling the raw tables."""
