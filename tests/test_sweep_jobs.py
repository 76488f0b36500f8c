"""Jobs that show a sweep in another form agree with the sweep itself."""

from __future__ import annotations

import pytest

from vicinity.plans import documents, funding, specimens


def test_curves_hold_the_sweep(spark, sf001):
    sweep: dict[tuple, dict] = {}
    for r in funding.funding_k_sweep(spark, sf001).collect():
        sweep.setdefault((r["metric"], r["neighbors"]), {})[r["label"]] = r["value"]
    curves = {(r["metric"], r["neighbors"]): r["series"] for r in funding.metric_curves(spark, sf001).collect()}
    assert curves == sweep and len(curves) == 30


@pytest.mark.parametrize(
    ("validate", "sweep"),
    [
        (specimens.specimen_cross_validate, specimens.specimen_k_sweep),
        (documents.document_language_cross_validate, documents.document_language_k_sweep),
    ],
    ids=["specimens", "languages"],
)
def test_cross_validation_is_the_sweep_at_five_neighbours(spark, sf0001, validate, sweep):
    at_five = {(r["metric"], r["label"]): (r["value"], r["n_folds"]) for r in sweep(spark, sf0001).where("neighbors = 5").collect()}
    assert {(r["metric"], r["label"]): (r["value"], r["n_folds"]) for r in validate(spark, sf0001).collect()} == at_five != {}
