"""DataFrame transformations: profiling, wide tables, labels, sampling, metrics and fairness."""
