"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one
before kept.  ``run`` writes what a stage returns as Parquet in the shared
checkpoint folder and reads it again for the next, so a lost executor never
costs more than one stage.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.contamination import find_contained_items
from shelfwise.llm.language import identify_languages, learn_languages
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.secrets import find_secrets, redact
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import table_path


def _keys(doc_id: str, version: F.Column) -> list[F.Column]:
    """Keys of a document that also match where there is no id."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(-1).cast("long")).alias("_id"),
            F.xxhash64(F.col(doc_id).isNull(), version).alias("_version")]


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole documents in a struct ``row``, so that no column of theirs clashes
    with the keys beside it."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.select("row", *_keys("row.doc_id", F.xxhash64("row.text")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing labels.

    Null and empty texts have none and go.  Repeated rows stay repeated."""
    said = identify_languages(docs, learn_languages(docs)).filter(~F.col("rejected"))
    return said.select(*[F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.`{c}`")
                         for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    kept = near_duplicates(docs).filter("kept").select(*_keys("doc_id", F.col("version")))
    return _keyed(docs).join(kept, ["_id", "_version"], "left_semi").dropDuplicates(["_id", "_version"]).select("row.*")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_contained_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    found = found.select(*_keys("doc_id", F.col("version"))).distinct()
    return _keyed(docs).join(found, ["_id", "_version"], "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and count their characters anew."""
    rows = _keyed(docs).select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    masked = find_secrets(rows).withColumn("text", redact(F.col("text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return masked.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of the model's length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    rows = spark.read.parquet(table_path(tables_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, rows, tables_dir).write.parquet(f"{folder}/{k}")
        rows = spark.read.parquet(f"{folder}/{k}")
    return rows
