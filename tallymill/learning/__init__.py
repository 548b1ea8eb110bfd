"""Model training and inference. Optimisation is delegated to MLlib wherever it implements the algorithm."""
