"""DataFrame operators: image steps, sampling and ranking, metrics, training histories, heads."""
