"""Table operators: DataFrame-to-DataFrame transformations."""
