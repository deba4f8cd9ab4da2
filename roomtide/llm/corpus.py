"""Shared helpers for reading corpus tables and selecting documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.sources.tables import table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and ``text``. Rows with a null id are dropped, as results are keyed by id."""
    texts = df.select(F.col(id_column).cast("long"), text_or_empty().alias("text"))
    return texts.filter(F.col(id_column).isNotNull())


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held out from training. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def select_docs_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``selected_ids``, deduplicated by id and text."""
    matched_docs = docs.join(selected_ids.select("doc_id"), "doc_id", "left_semi")
    return matched_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)
