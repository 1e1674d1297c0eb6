"""DataFrame-in, DataFrame-out building blocks: parsing, splits, metrics, factorization."""
