"""Each job against its brute-force DuckDB statement over the same sf0.01 tables."""

from __future__ import annotations

import pytest

from vicinity.plans import baselines, customers, documents, embeddings, funding, specimens
from vicinity.plans import reference_sql as sql

from .conftest import duck_views, normalized

CASES = [
    ("csv_fields", funding.csv_fields, sql.EXPORT_FIELDS_SQL),
    ("row_index", funding.row_index, sql.LINE_IDS_SQL),
    ("line_quarantine", funding.line_quarantine, sql.LINE_QUARANTINE_SQL),
    ("clean_amounts", funding.clean_amounts, sql.CLEAN_AMOUNTS_SQL),
    ("companies_load", funding.funding_companies_load, sql.COMPANIES_SQL),
    ("export_file_summary", funding.export_file_summary, sql.EXPORT_FILE_SUMMARY_SQL),
    ("sample", funding.bernoulli_sample_query, sql.SAMPLE_SQL),
    ("split", funding.train_test_split_query, sql.SPLIT_SQL),
    ("holdout_complement", funding.holdout_complement_query, sql.HOLDOUT_COMPLEMENT_SQL),
    ("minmax_fit", funding.minmax_fit, sql.MINMAX_FIT_SQL),
    ("minmax_transform", funding.minmax_transform, sql.MINMAX_TRANSFORM_SQL),
    ("pairwise_distances", funding.pairwise_distances_query, sql.PAIRWISE_DISTANCES_SQL),
    ("nearest_neighbors", funding.nearest_neighbors_query, sql.NEAREST_NEIGHBORS_SQL),
    ("majority_vote", funding.majority_vote_query, sql.MAJORITY_VOTE_SQL),
    ("holdout_predictions", funding.funding_holdout_predictions, sql.HOLDOUT_PREDICTIONS_SQL),
    ("holdout_report", funding.funding_holdout_report, sql.HOLDOUT_REPORT_SQL),
    ("holdout_report_unscaled", funding.funding_holdout_report_unscaled, sql.HOLDOUT_REPORT_UNSCALED_SQL),
    ("class_list", funding.class_list, sql.CLASS_LIST_SQL),
    ("accuracy", funding.accuracy, sql.ACCURACY_SQL),
    ("confusion_counts", funding.confusion_counts_query, sql.CONFUSION_COUNTS_SQL),
    ("run_summary", funding.funding_run_summary, sql.RUN_SUMMARY_SQL),
    ("unknown_status", funding.funding_unknown_status, sql.UNKNOWN_STATUS_SQL),
    ("results_roundtrip", funding.results_roundtrip, sql.RESULTS_ROUNDTRIP_SQL),
    ("kfold_assign", funding.kfold_assign, sql.KFOLD_ASSIGN_SQL),
    ("kfold_inclusive", funding.kfold_assign_inclusive_range, sql.KFOLD_INCLUSIVE_SQL),
    ("fold_minmax_fit", funding.fold_minmax_fit, sql.FOLD_MINMAX_FIT_SQL),
    ("fold_scores", funding.fold_scores, sql.FOLD_SCORES_SQL),
    ("cross_validate", funding.cross_validate, sql.CROSS_VALIDATE_SQL),
    ("k_sweep", funding.funding_k_sweep, sql.FUNDING_K_SWEEP_SQL),
    ("k_sweep_unscaled", funding.funding_k_sweep_unscaled, sql.FUNDING_K_SWEEP_UNSCALED_SQL),
    ("k_sweep_accuracy", funding.k_sweep_accuracy, sql.K_SWEEP_ACCURACY_SQL),
    ("curve_files", funding.funding_metric_curve_files, sql.METRIC_CURVE_FILES_SQL),
    ("arrival_quarantine", funding.arrival_quarantine, sql.ARRIVAL_QUARANTINE_SQL),
    ("attach_labels", specimens.attach_labels, sql.ATTACH_LABELS_SQL),
    ("restrict_labels", specimens.restrict_labels, sql.RESTRICT_LABELS_SQL),
    ("specimen_report", specimens.specimen_holdout_report, sql.SPECIMEN_HOLDOUT_REPORT_SQL),
    ("specimen_neighbors", specimens.specimen_nearest_neighbors, sql.SPECIMEN_NEAREST_NEIGHBORS_SQL),
    ("align_predictions", specimens.align_predictions, sql.ALIGN_PREDICTIONS_SQL),
    ("neighbor_classify", specimens.neighbor_classify, sql.NEIGHBOR_CLASSIFY_SQL),
    ("specimen_k_sweep", specimens.specimen_k_sweep, sql.SPECIMEN_K_SWEEP_SQL),
    ("embeddings_report", embeddings.embeddings_holdout_report, sql.EMBEDDINGS_HOLDOUT_REPORT_SQL),
    ("embeddings_predictions", embeddings.embeddings_holdout_predictions, sql.EMBEDDINGS_HOLDOUT_PREDICTIONS_SQL),
    ("embeddings_neighbors", embeddings.embeddings_nearest_neighbors, sql.EMBEDDINGS_NEAREST_NEIGHBORS_SQL),
    ("embeddings_k_sweep", embeddings.embeddings_k_sweep, sql.EMBEDDINGS_K_SWEEP_SQL),
    ("letter_features", documents.document_letter_features, sql.LETTER_FEATURES_SQL),
    ("language_report", documents.document_language_report, sql.LANGUAGE_REPORT_SQL),
    ("language_k_sweep", documents.document_language_k_sweep, sql.LANGUAGE_K_SWEEP_SQL),
    ("quality_report", documents.document_quality_report, sql.QUALITY_REPORT_SQL),
    ("toxic_report", documents.document_toxic_report, sql.TOXIC_REPORT_SQL),
    ("customer_features", customers.customer_order_features, sql.CUSTOMER_FEATURES_SQL),
    ("segment_report", customers.customer_segment_report, sql.SEGMENT_REPORT_SQL),
    ("market_report", funding.funding_market_report, sql.MARKET_REPORT_SQL),
    ("seed_spread", funding.funding_holdout_seed_spread, sql.SEED_SPREAD_SQL),
    ("language_distances", documents.document_language_distances, sql.LANGUAGE_DISTANCES_SQL),
    ("tuned_report", specimens.specimen_tuned_report, sql.SPECIMEN_TUNED_REPORT_SQL),
    ("fill_missing", specimens.specimen_fill_missing, sql.FILL_MISSING_SQL),
    ("baselines", baselines.holdout_baselines, sql.HOLDOUT_BASELINES_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, statement):
    got = job(spark, sf001)
    expected = duck.execute(statement).fetchall()
    cols = [d[0] for d in duck.description]
    assert got.columns == cols
    assert normalized(got.collect()) == normalized(expected)
