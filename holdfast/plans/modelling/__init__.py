"""Training, backtesting and explaining the classifiers."""
