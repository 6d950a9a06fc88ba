"""Delimited files by path.  The files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from starloom.sources.feeds import PURCHASE_FEED_SCHEMA, csv_scan_inferred, csv_scan_typed

HEADER = ",".join(c for c in PURCHASE_FEED_SCHEMA.fieldNames() if c != "line_no")


def _line(n, fields=13):
    return ",".join([f"{n}", ' a"b ', "", *["x"] * (fields - 3)])


def _write(folder, name, lines):
    (folder / name).write_text("".join(line + "\r\n" for line in [HEADER, *lines]), newline="")


def test_lines_are_numbered_over_files_and_splits(spark, tmp_path):
    _write(tmp_path, "b.csv", [_line(n) for n in range(4001, 4004)])
    _write(tmp_path, "a.csv", [_line(n) for n in range(1, 4001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = csv_scan_typed(spark, str(tmp_path), PURCHASE_FEED_SCHEMA)
        assert rows.rdd.getNumPartitions() > 5
        assert rows.where(F.col("line_no") != F.col("fecha").cast("bigint")).count() == 0
        assert rows.agg(F.count("line_no"), F.max("line_no")).first()[:] == (4003, 4003)
        first = rows.where("line_no = 1").first()
        assert (first.cod_proveedor, first.nombre_proveedor) == (' a"b ', None)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("fields", [12, 14])
def test_a_line_with_another_number_of_fields_fails_the_read(spark, tmp_path, fields):
    _write(tmp_path, "a.csv", [_line(1), _line(2, fields)])
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_scan_typed(spark, str(tmp_path), PURCHASE_FEED_SCHEMA).collect()


def test_types_are_inferred_for_exploration(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a;b\n1;x\n2;NA\n")
    rows = csv_scan_inferred(spark, str(tmp_path / "t.csv"), ";", ("NA",))
    assert rows.dtypes == [("a", "int"), ("b", "string")] and [tuple(r) for r in rows.collect()] == [(1, "x"), (2, None)]
