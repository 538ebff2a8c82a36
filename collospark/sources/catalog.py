"""Tables stored as ``<base>/<name>.parquet``, read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of every input table; reading with an explicit schema skips
# inference and pins the types the jobs expect.
TABLE_SCHEMAS = {
    "ngram_lines": "record_id bigint, value string",
    "bigram_counts": ("corpus string, version string, w1 string, w2 string, year int, "
                      "match_count bigint, page_count bigint, volume_count bigint"),
    "stopword_lists": "lang string, line_no int, entry string",
    "volumes": "volume_id bigint, title string, lang string, pub_year int, page_count int",
    "book_pages": ("page_id bigint, volume_id bigint, page_no int, scanned_at timestamp, "
                   "ingested_at timestamp, text string"),
    "stage_runs": ("run_id bigint, args array<string>, started_at timestamp, stopped_at timestamp, "
                   "status string, last_step int"),
    "stage_lines": "run_id bigint, file_name string, line_no bigint, value string",
    "pair_judgments": ("judgment_id bigint, judge string, decade int, w1 string, w2 string, "
                       "verdict string, judged_at timestamp, comment string"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
