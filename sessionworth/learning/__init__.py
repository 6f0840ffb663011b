"""Cross-validation folds, boosted trees, hyperparameter search and model stacking."""
