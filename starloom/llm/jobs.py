"""The corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, language, licences, mixing, near_duplicates, neighbours, quality, scoring, token_counts, token_files, warc
from starloom.llm.storage import bound_batches, written
from starloom.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """A stable fold number per document, for holding some out of training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules whose thresholds adapt to its language and source."""
    docs = read_table(spark, tables_dir, "documents")
    measured = written(docs.select("doc_id", "lang", "source", quality.measure(F.col("text")).alias("measures")), "quality")
    judged = quality.apply_rules(measured, quality.thresholds(measured, "measures", "lang", "source"))
    return judged.select(
        "doc_id",
        *[F.col(f"measures.{k}").alias(k) for k in quality.MEASURES[:5]],
        F.col("quality.base_failed").alias("base_failed"),
        F.col("quality.kept").alias("kept"),
        F.col("quality.reasons").alias("reasons"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 4,096."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(sized, "text", tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("_l"))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score"), F.col("_l.ambiguous").alias("ambiguous"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands verbatim in benchmark items, and which items those are."""
    test = decontamination.read_test_items(read_table(spark, tables_dir, "benchmark"))
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", decontamination.find_matches(F.col("text"), test).alias("_m"))
    items = F.array_sort(F.array_distinct("_m.items"))
    return found.select(
        "doc_id",
        F.col("_m.n_words").alias("n_words"),
        F.col("_m.n_hit").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("_m")).alias("contaminated"),
        F.col("_m.longest").alias("longest_match"),
        F.col("_m.longest_item").alias("longest_match_item"),
        F.col("_m.longest_at").alias("longest_match_at"),
    )


#: How strongly each margin is evened out: 1 leaves token shares as they are, 0 makes them equal.
MIX_POWERS = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the documents whose tokens meet flattened shares of sources, languages and topics."""
    docs = read_table(spark, tables_dir, "documents")
    topic = mixing.topic_of(F.col("text"), mixing.learn_topics(docs))
    sized = docs.select("doc_id", "source", "lang", topic.alias("topic"), mixing.word_count(F.col("text")).alias("n_words"), F.xxhash64("text").alias("text_hash"))
    cells = written(sized, "mixing")
    targets = mixing.flattened_targets(cells, MIX_POWERS, F.col("n_words"))
    kept = mixing.sample(cells, targets, F.col("n_words"), text="text_hash")
    return kept.select("doc_id", "source", "lang", "topic", "n_words", "mixing.weight", "mixing.probability")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as token files and read back where each document's ids stand."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies, by nine tenths of their three-word shingles, that every document belongs to."""
    return near_duplicates.group_documents(read_table(spark, tables_dir, "documents"), rule=near_duplicates.Rule(shingle=3, least=90))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 1, F.lit(False))
    model = scoring.fit(docs.where(~held_out))
    found = scoring.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select(
        "doc_id",
        "held_out",
        F.col("lm.n_tokens").alias("n_tokens"),
        F.col("lm.n_known").alias("n_known"),
        F.lit(model.pairs.n).cast("bigint").alias("train_tokens"),
        F.col("lm.base").alias("base_score"),
        F.col("lm.score").alias("score"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("url")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, tables_dir, "documents")
    return licences.find_licences(docs, licences.fit(spark, docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, to every twentieth one."""
    vectors = neighbours.usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = neighbours.nearest(neighbours.build_index(vectors), vectors.where(F.col("id") % 20 == 0))
    return found.withColumnRenamed("id", "vec_id")
