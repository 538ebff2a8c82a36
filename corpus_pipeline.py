"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, base), works on every row that the one before
it kept, and is written as Parquet before the next one starts, so a lost
executor costs at most one stage's tasks.  base is the folder of the input
tables; the first stage reads the toxicity labels there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import jaccard, mixing, packing, secrets, tables, toxicity
from collospark.session import require_checkpoint_dir
from collospark.sources.catalog import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(base, "labels")))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; rows without an id stay."""
    spare = jaccard.near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The sources mixed to their target weights; documents repeat as often as the mix reads them."""
    return mixing.mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents and the windows they fill."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table; the stages' tables lie in a new folder of the checkpoint folder."""
    docs = tables.read_documents(spark, base)
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
