"""From raw documents to token files for training, in five stages.

Each stage works on all documents that the one before it kept.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it back for the
next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixing, near_duplicates, quality, token_files
from starloom.llm.jobs import MIX_POWERS, read_table, tokenizer_file
from starloom.llm.storage import passing_tables, written
from starloom.session import scratch_path


def _rows(docs: DataFrame, *names: str) -> DataFrame:
    """Each document as one column ``row``, beside the named ones, so that what a stage adds never meets the documents' own columns."""
    return docs.select(F.struct(*docs.columns).alias("row"), *names)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules of their language and source reject; one without text has no words and goes."""
    measured = written(_rows(docs, "lang", "source").withColumn("measures", quality.measure(F.col("row.text"))), "measured")
    # Once the thresholds are stored, Spark knows how few they are, and sends them to the documents instead of moving these.
    fences = written(quality.thresholds(measured, "measures", "lang", "source"), "thresholds")
    judged = quality.apply_rules(measured, fences)
    return judged.where("quality.kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near copies.

    Rows are told apart by a number of their own, as ids can be missing or repeated; documents without text all stay.
    """
    rows = written(_rows(docs, "doc_id").withColumn("number", F.monotonically_increasing_id()), "rows")
    with passing_tables(spark) as lasting:
        groups = near_duplicates.group_documents(rows.select("number", "row.text"), "number")
        named = groups.join(rows.select("number", "doc_id"), "number")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
        kept = named.groupBy("component_id").agg(first.alias("first")).select("first.number")
        extra = lasting(groups.select("number").join(kept, "number", "left_anti"), "copies")
    return rows.join(extra, "number", "left_anti").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items; one without text has none of it and stays."""
    test = decontamination.read_test_items(read_table(spark, sf_dir, "benchmark"))
    matched = _rows(docs).withColumn("match", decontamination.find_matches(F.col("row.text"), test))
    return matched.where(~decontamination.contaminated(F.col("match"))).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three quarters of all words so that sources, languages and topics meet their target shares.

    Documents without words go, as they add nothing to any share.
    """
    with passing_tables(spark):
        topics = mixing.learn_topics(docs)
    topic = mixing.topic_of(F.col("row.text"), topics)
    sized = _rows(docs, "doc_id", "text", "source", "lang").withColumns({"topic": topic, "n_words": mixing.word_count(F.col("text"))})
    sized = written(sized.withColumn("text", F.xxhash64("text")), "sized")
    targets = mixing.flattened_targets(sized, MIX_POWERS, F.col("n_words"))
    return mixing.sample(sized, targets, F.col("n_words")).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files with each document's language and source, and list where its ids stand."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2, carry=("lang", "source"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
