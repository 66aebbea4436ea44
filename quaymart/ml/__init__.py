"""The late-delivery model: features, training, evaluation, scoring and explanation."""
