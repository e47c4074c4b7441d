"""Turn raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.suffix_dedup import remove_repeated_strings
from tillroll.llm.tables import written

#: Passages from about 50 short words on are removed where an earlier document holds them.
PASSAGE_BYTES = 200

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without letters); fill in missing languages.

    They stay missing where no document has a label to learn from."""
    found = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred").isNull() | (F.col("lang_pred") != UNKNOWN))
    return docs.select(*COLUMNS).join(found, "doc_id").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents of which nothing is left go.

    The first document keeps a passage, so no text is lost. Null texts have no passages and stay, as empty ones."""
    cut = remove_repeated_strings(docs, PASSAGE_BYTES, carry=["lang", "source"], keep_first=True)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    return left.select("doc_id", F.col("kept").alias("text"), "carried.lang", "carried.source", F.length("kept").cast(docs.schema["n_chars"].dataType).alias("n_chars"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; a document taken twice is there twice."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.select(*COLUMNS).join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each),
    ("suffix_dedup", without_repeated_strings),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
