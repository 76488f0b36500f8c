"""Jobs that read derived rows several times derive them once."""

from __future__ import annotations

import pytest

from vicinity.plans import customers, documents, specimens


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (documents.language_run, "documents"),
        (lambda spark, folder: documents.label_run(spark, folder, "quality"), "documents"),
        (specimens.specimen_run, "specimen_labels"),
        (customers.segment_run, "orders"),
    ],
)
def test_scoring_does_not_read_the_source_tables_again(spark, sf0001, job, table):
    assert not [f for f in job(spark, sf0001).predictions.inputFiles() if table in f.split("/")[-1]]
