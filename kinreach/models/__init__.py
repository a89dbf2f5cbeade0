"""The naive Bayes audience model, its evaluation and its challenger models."""
