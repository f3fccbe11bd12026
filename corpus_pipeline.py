"""A corpus in five stages: quality rules, language, repeated lines, near duplicates, packing.

Each stage reads what the one before it kept and has the columns of
``documents``; only the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language_id, line_dedup, packing, quality_rules, simhash_dedup
from tessera.llm.queries import table, tokenizer_file
from tessera.llm.shared import persisted


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the labelled ones."""
    measures = quality_rules.text_measures(F.col("text"))
    chosen = quality_rules.calibrate(persisted(docs.select("doc_id", measures.alias("measures")), "measures"), table(spark, sf_dir, "labels"))
    own = [docs[c] for c in docs.columns]
    judged = docs.select(F.struct(*own).alias("doc"), measures.alias("measures"))
    return judged.where(quality_rules.passes(F.col("measures"), chosen)).select("doc.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in."""
    found = language_id.predicted_language(F.col("text"), language_id.train(docs))
    judged = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), found.alias("found"))
    judged = judged.where(F.col("found.lang_pred") != language_id.UNKNOWN)
    return judged.select(*(F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that others repeat; those that lose all their words go."""
    text, n_chars = F.col("found.text"), F.length("found.text").cast("long")
    stripped = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("rest")))
    stripped = stripped.withColumnRenamed("lines", "found").where((F.col("found.n_dropped") == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": text, "n_chars": n_chars}
    return stripped.select(*(new.get(c, F.col("rest")[c] if c != "text" else text).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.one_of_each_group(docs, shingle_words=3, max_bits=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, with related documents side by side."""
    # the stages before it have left little room in the Python workers' memory
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), words_remembered=75_000)


STAGES = [
    ("quality rules", good_documents),
    ("language", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persisted(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
