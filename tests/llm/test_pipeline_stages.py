"""The stages of the pipeline and the registered jobs on small tables.  All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import jobs, language, mixing, quality

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer folder")
#: Names that the operators use themselves; the documents' own columns bear them too.
OWN = {"topic": "mine", "n_words": "many", "measures": "m", "quality": "q", "match": "x", "_row": "r", "row": "w", "mixing": "y", "n": "z"}


def _prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    passage = _prose(rng, 40)
    texts = [_prose(rng, rng.randint(40, 90)) for _ in range(80)]
    texts += [texts[0], texts[0] + " extra", passage + " " + _prose(rng, 20), None, "", "two words", _prose(rng, 120_000)]
    rows = [(i if i != 3 else 2, t, None if i % 9 == 0 else "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.mark.parametrize("stage", FILTERS, ids=lambda f: f.__name__)
def test_stages_hand_on_the_documents_own_columns(spark, tables, stage):
    docs = jobs.read_table(spark, tables, "documents").withColumns({name: F.lit(value) for name, value in OWN.items()})
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    assert 40 < kept.count() < docs.count() and kept.exceptAll(docs).count() == 0
    assert stage(spark, docs.where("doc_id < 0"), tables).count() == 0


def test_stages_drop_what_they_should(spark, tables):
    docs = jobs.read_table(spark, tables, "documents")
    gone = {stage: {r.n for r in docs.exceptAll(stage(spark, docs, tables)).select(F.length("text").alias("n")).collect()} for stage in FILTERS[:3]}
    length = {r.doc_id: r.n for r in docs.select("doc_id", F.length("text").alias("n")).collect()}
    assert gone[corpus_pipeline.keep_good] >= {None, 0, 9}
    assert gone[corpus_pipeline.drop_near_copies] == {length[80], length[81]}
    assert gone[corpus_pipeline.drop_benchmark_text] == {length[82]}


@needs_tokenizers
def test_the_pipeline_ends_in_token_files(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert 20 < out.count() < 80 and out.agg(F.min("start")).first()[0] == 0
    assert out.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0] == out.agg(F.sum("n_tokens")).first()[0]


def test_fences_follow_the_spread_of_their_source(spark):
    rng = random.Random(2)
    rows = [("tidy", _prose(rng, 60), 0) for _ in range(300)]
    rows += [("loose", " ".join("x" * rng.randint(1, 12) if rng.random() < share else "abcd" for _ in range(60)), 0) for share in [rng.random() for _ in range(300)]]
    rows += [(source, _prose(rng, 60, "a") + " " + " ".join("b" * 9 for _ in range(50)), 1) for source in ("tidy", "loose")]
    docs = spark.createDataFrame([(s, t, "en", odd) for s, t, odd in rows], "source string, text string, lang string, odd int").withColumn("m", quality.measure(F.col("text")))
    fences = {r.source: r for r in quality.thresholds(docs, "m", "lang", "source").collect()}
    assert fences["loose"].word_length_most > fences["tidy"].word_length_most + 1
    few = docs.where("source = 'tidy' or rand(3) < 0.1")
    assert quality.thresholds(few, "m", "lang", "source").where("source = 'loose'").first().word_length_most < fences["loose"].word_length_most


def test_one_stray_document_hardly_changes_the_sample(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng, 50), rng.choice("aab"), rng.choice("xxxy")) for i in range(2000)]
    stray = [(9999, "one odd text", "rare", "rare")]

    def kept(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("n", mixing.word_count(F.col("text")))
        found = mixing.sample(docs, mixing.flattened_targets(docs, {"source": 0.7, "lang": 0.7}, F.col("n")), F.col("n"))
        return found.agg(F.sum(F.col("n"))).first()[0], found.where("doc_id = 9999").count()

    before, after = kept(rows), kept(rows + stray)
    assert abs(before[0] / 100_000 - 0.75) < 0.03 and after[1] == 1
    assert abs(after[0] - before[0]) < 0.01 * before[0]


def test_topics_follow_the_words(spark):
    rng = random.Random(6)
    rows = [(k, _prose(rng, 60, letters)) for _ in range(60) for k, letters in enumerate(["abc", "xyz", "mno"])] + [(9, None), (9, " ")]
    docs = spark.createDataFrame(rows, "kind int, text string")
    found = docs.select("kind", mixing.topic_of(F.col("text"), mixing.learn_topics(docs, topics=3)).alias("topic")).groupBy("kind", "topic").count().collect()
    assert {r.kind: r["count"] for r in found} == {0: 60, 1: 60, 2: 60, 9: 2} and len({r.topic for r in found}) == 4


def test_signs_and_fractions_are_no_letters(spark):
    docs = spark.createDataFrame([("hello there world", "en"), ("hola que tal amigo", "es")] * 20, "text string, lang string")
    model = language.fit(docs)
    odd = spark.createDataFrame([("½ ² 12",), ("123",), (None,), ("ª",)], "text string")
    found = [r.l.lang for r in odd.coalesce(1).select(language.predict(F.col("text"), model).alias("l")).collect()]
    assert found[:3] == ["und"] * 3 and found[3] != "und"


def test_registered_jobs_hold_out_the_documents_they_should(spark, tables):
    from zlib import crc32

    for job, folds in [(jobs.document_languages, 3), (jobs.document_scores, 5)]:
        found = job(spark, tables).select("doc_id", "held_out").collect()
        assert len(found) == 87 and all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == 1) for r in found)
    overlap = {r.doc_id: r for r in jobs.benchmark_overlap(spark, tables).collect()}
    assert (overlap[82].n_hit, overlap[82].n_items, overlap[82].contaminated) == (40, 1, True)
    assert sum(r.contaminated for r in overlap.values()) == 1


def test_topics_are_learned_from_every_document(spark):
    rng = random.Random(8)
    texts = [_prose(rng, 12, "abc") for _ in range(6000)] + [_prose(rng, 12, "xyz") for _ in range(6000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = mixing.learn_topics(docs, topics=2, rounds=2)
    more = mixing.learn_topics(docs.union(docs.limit(1).withColumn("text", F.lit("one more"))), topics=2, rounds=2)
    assert (model.weights != more.weights).any() and model.weights.shape == more.weights.shape


def test_grouping_leaves_no_tables_of_pairs_behind(spark):
    from pathlib import Path

    from starloom.llm import near_duplicates
    from starloom.session import checkpoint_root

    rng = random.Random(9)
    text = _prose(rng, 60)
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, _prose(rng, 60))], "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    found = {r.doc_id: r.component_id for r in near_duplicates.group_documents(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    assert sorted(p.name.split("-")[1] for p in set(folder.iterdir()) - before) == ["groups", "members", "texts"]


def test_texts_are_stored_once_while_near_copies_are_found(spark, tmp_path):
    from pathlib import Path

    from starloom.session import checkpoint_root

    size = lambda folder: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    rng = random.Random(12)
    rows = [(i, _prose(rng, 3000)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    docs.write.option("compression", "zstd").parquet(str(tmp_path / "docs"))
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    assert corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "docs")), "").count() == 40
    assert sum(map(size, set(folder.iterdir()) - before)) < 1.5 * size(tmp_path / "docs")
