"""Random forest model for ZIP risk: training data, fitting, evaluation and scoring."""
