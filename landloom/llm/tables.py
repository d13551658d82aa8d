"""Read the corpus tables and deduplicate them by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from landloom.runtime import repartition_for_parsing
from landloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def select_ids_and_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``doc_id, text`` and any extra columns, partitioned to use all cores.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")
    return repartition_for_parsing(
        documents.select(col("doc_id").cast("long"), text, *extra_columns), documents
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` per id.

    Only the ids are shuffled unless there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if not df.groupBy(id_column).count().filter("count > 1").count():
        return df
    struct_df = df.select(id_column, content_column, struct("*").alias("row"))
    deduped_df = struct_df.groupBy(id_column).agg(
        max_by("row", struct(content_column, xxhash64(to_json("row")))).alias("row")
    )
    return deduped_df.select("row.*")
