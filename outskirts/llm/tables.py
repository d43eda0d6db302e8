"""Schemas and loaders for the Parquet tables read by the built-in corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def load_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``doc_id`` of each document labelled as high quality."""
    return load_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
