"""Models trained on sales history. Each predictive model is evaluated on held-out data."""
