"""Customer value models: training, scoring, evaluation and explainability with MLlib."""
