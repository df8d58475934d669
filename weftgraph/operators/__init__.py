"""DataFrame-in, DataFrame-out algorithms, built from Spark expressions."""
