"""The text operators applied to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, language_id, line_dedup, minhash_dedup, packing, quality_classifier, quality_rules, simhash_dedup, url_filter, vector_search
from tessera.llm.shared import persisted

#: Labelled documents that the quality classifier learns from, at most.
MOST_LABELS = 16_000
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> F.Column:
    """Fold of a document by its id, to hold out some of them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    chosen = quality_classifier.bounded_labels(labels, MOST_LABELS)
    model = quality_classifier.train(docs.join(F.broadcast(chosen), "doc_id").select("text", "quality"))
    return docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                       quality_classifier.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because other documents repeat them, and the digest of what stays."""
    found = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    measured = persisted(docs.select("doc_id", quality_rules.text_measures(F.col("text")).alias("measures")), "measures")
    chosen = quality_rules.calibrate(measured, table(spark, data_dir, "labels"))
    m = F.col("measures")
    return measured.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
                           "measures.n_repeat_words", quality_rules.base_failed(m).alias("base_failed"), quality_rules.passes(m, chosen).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of every document lie where in which training sequence."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow every page."""
    host, path = url_filter.url_parts(F.col("url"))
    pages = table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return url_filter.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.simhash_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set, its group of similar documents, and whether it is the one that stays."""
    return minhash_dedup.minhash_groups(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language_id.train(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        language_id.predicted_language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encoded(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
