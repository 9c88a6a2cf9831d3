"""Readers with explicit schemas for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuline.sources import files
from quipuline.sources.tables import scan_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "blocked_urls": "url string",
    "url_rules": "host string, path string, verdict string",
    "secret_findings": "value string, before string, after string, path string, is_secret boolean",
}
SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, table), SCHEMAS[table])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Text processing is expensive, so a small table with few files is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    fs, path = files.resolve_hadoop_path(spark, table_path(data_dir, "documents"))
    if (
        len(docs.inputFiles()) < parallelism
        and fs.getContentSummary(path).getLength() <= SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs
