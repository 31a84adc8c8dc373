"""Model selection: holdout predictions, cross-validation and backtests on the archive."""
