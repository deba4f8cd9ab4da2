"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return documents with an unchanged schema. See each underlying operator for how it
handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from roomtide.llm.corpus import is_held_out, read_table
from roomtide.llm.decontamination import drop_contaminated
from roomtide.llm.exact_dedup import drop_exact_duplicates
from roomtide.llm.jaccard_join import drop_near_duplicates
from roomtide.llm.language_id import drop_unknown_languages, train_language_models
from roomtide.llm.packing import packing_plan
from roomtide.sources.scratch import output_folder, scratch_scope
from roomtide.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on the documents' labels and drop documents that match none."""
    return drop_unknown_languages(
        docs, train_language_models(docs.filter(~is_held_out()))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, fold_case=True, keep_largest=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by five-word shingle similarity, keeping each cluster's smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a position in a 1024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as ``<stage>.parquet`` to ``out_dir`` (scratch space by default) and read
    back by the next stage. Fails if the directory already contains a stage's output.
    """
    results_dir = output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(table_path(results_dir, name))
        docs = read_table(spark, results_dir, name)
    return docs
