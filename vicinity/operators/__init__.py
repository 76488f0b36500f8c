"""Table-level operators: sampling and splitting, folds, scaling, neighbour search, votes, metrics."""

from .sampling import (
    bernoulli_sample,
    bernoulli_sample_unseeded,
    train_test_split,
    train_test_split_unseeded,
    holdout_complement,
)
from .ordering import dense_positions
from .folds import assign_folds, inclusive_range_folds, fold_training_rows
from .scaling import fit_minmax, minmax_long, apply_minmax
from .neighbors import NeighborIndex, build_index, pairwise_distances, nearest_neighbors, majority_vote, sweep_votes, classify
from .metrics import align_predictions, confusion_counts, class_report, accuracy_summary

__all__ = [
    "bernoulli_sample",
    "bernoulli_sample_unseeded",
    "train_test_split",
    "train_test_split_unseeded",
    "holdout_complement",
    "dense_positions",
    "assign_folds",
    "inclusive_range_folds",
    "fold_training_rows",
    "fit_minmax",
    "minmax_long",
    "apply_minmax",
    "NeighborIndex",
    "build_index",
    "pairwise_distances",
    "nearest_neighbors",
    "majority_vote",
    "sweep_votes",
    "classify",
    "align_predictions",
    "confusion_counts",
    "class_report",
    "accuracy_summary",
]
