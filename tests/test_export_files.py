"""Plain export files keep their line numbers however they are cut. All lines here are made up for the test."""

from __future__ import annotations

import random

import pytest

from vicinity.plans import funding
from vicinity.sources.files import read_export_files


def _line(rng: random.Random, n: int) -> str:
    fields = [f"/organization/x-{n}", rng.choice(['"Acme, Inc."', " Zoë ", "Plain"]), *["x"] * 32]
    for at, value in ((5, rng.choice([" - ", '"1,000"', "n/a"])), (6, "operating"), (11, "1"), (18, "2"), (19, "3"), (32, "4"), (33, "5")):
        fields[at] = value
    return ",".join(fields)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Files that end their lines in different ways, one of them empty; and their lines by name."""
    rng, path, lines = random.Random(2), tmp_path_factory.mktemp("export"), {}
    for name, end, count in (("b.csv", "\n", 900), ("B.csv", "\r\n", 400), ("é.csv", "\r", 50), ("a.csv", "\n", 0), ("c.csv", "\n", 1)):
        own = [rng.choice(["", "slug,name", "short,line", _line(rng, n), _line(rng, n)]) for n in range(count)]
        if own:
            own[-1] = _line(rng, count)
        lines[name] = own
        (path / name).write_bytes((end.join(own) + (end if name == "b.csv" else "")).encode())
    return str(path), lines


@pytest.mark.parametrize("split_bytes", ["512", "4k", "128m"])
def test_numbers_do_not_depend_on_the_cuts(spark, folder, split_bytes):
    path, lines = folder
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_export_files(spark, path)
        parts = got.rdd.getNumPartitions()
        rows = sorted((r["id"], r["file_name"], r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, n, line) for name in sorted(lines, key=str.encode) for n, line in enumerate(lines[name])]
    assert rows == [(i, *row) for i, row in enumerate(want)]
    assert split_bytes != "512" or parts > 100


def test_companies_and_quarantine_from_files(spark, folder, tmp_path):
    path, lines = folder
    rows = [(name, n, line) for name, own in lines.items() for n, line in enumerate(own)]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    loaded = funding.load_company_files(spark, path, f"{tmp_path}/files")
    same = funding.load_companies(spark, table, f"{tmp_path}/table")
    assert loaded.count() == same.count() > 100
    assert loaded.select(same.columns).exceptAll(same).count() == 0
    quarantined = [spark.read.parquet(f"{tmp_path}/{kind}/quarantine") for kind in ("files", "table")]
    assert quarantined[0].exceptAll(quarantined[1]).count() == 0 and quarantined[0].count() == quarantined[1].count() > 100
