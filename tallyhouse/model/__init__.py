"""The fraud model: features, training, evaluation and explanations."""
