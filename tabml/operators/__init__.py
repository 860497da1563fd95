"""DataFrame operators: preparation, splits, vocabularies, encoders, models, metrics, text."""
