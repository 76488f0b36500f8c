"""vicinity: exact nearest-neighbour classification and model evaluation on Spark DataFrames.

Every step takes and returns DataFrames and stays distributed: loading and cleaning
delimited company export lines, repeatable sampling and splitting, min-max scaling,
exact k-nearest-neighbour search with a majority vote, per-class metrics, k-fold
cross-validation and sweeps over the neighbour count, and a streaming ingest and
classifier for lines that keep arriving.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
