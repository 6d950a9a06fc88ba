"""Merkle manifests against a plain tree.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _built(docs, **keep):
    leaf = manifest.row_digest("doc_id", "text")
    return manifest.build(docs, "doc_id", "lang", leaf, **keep).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof")))


@pytest.fixture(scope="module")
def rows():
    ids = [7, 3, 40_000, 32_768, 32_767, 511, 512, -5, 10**12, 90]
    made = [(i, f"text é {i}", "en") for i in ids] + [(1, None, None), (2, "", None), (5, "x" * 600_000, "de")]
    return made + [(100_000 + i, str(i), "fr") for i in range(4_500)]  # more than one slot array


def test_every_leaf_leads_to_the_root_of_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = {r.doc_id: r for r in _built(docs.withColumns({"slot": F.lit(1), "node": F.lit("n"), "grp": F.lit("g")})).collect()}
    groups = {}
    for i, text, lang in sorted(rows):
        groups.setdefault(lang, []).append(_hash(_field(i), _field(text)))
    subroots = {lang: _plain_root(leaves) for lang, leaves in groups.items()}
    root = _plain_root([subroots[lang] for lang in (None, "de", "en", "fr")])
    assert len(found) == len(rows)
    for i, text, lang in rows:
        r = found[i]
        assert (r.leaf, r.subroot, r.root, r.folded) == (_hash(_field(i), _field(text)), subroots[lang], root, root)


def test_rows_with_missing_or_repeated_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "c")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    found = _built(docs, keep={"changed": manifest.row_digest(F.lit("other"))}).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    assert all(r.folded == r.root for r in found)
    assert len({str(r.proof) for r in found}) == len(rows)
    changed = spark.createDataFrame(found).select(manifest.fold(F.col("changed"), F.col("proof")).alias("r"), "root")
    assert changed.where("r = root").count() == 0


def test_a_single_row_is_its_own_root_and_an_empty_table_has_none(spark):
    docs = spark.createDataFrame([(9, "only", None)], "doc_id long, text string, lang string")
    row = _built(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded and row.proof == []
    assert _built(docs.where("doc_id < 0")).count() == 0
