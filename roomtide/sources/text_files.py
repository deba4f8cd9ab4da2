"""Text file I/O for gateway logs, landing files, location files and the location listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.sequences import with_row_number
from roomtide.session import max_batch_bytes, settings
from roomtide.sources import schemas
from roomtide.sources.folders import Folder, replace_folder
from roomtide.sources.tables import conform_to_schema, empty_dataframe

# Spark pads part-file numbers to five digits, so names would sort incorrectly beyond this limit.
MAX_LOG_FILES = 100_000

_LISTING_CSV_OPTIONS = {
    "sep": " ",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a text log into a DataFrame with a single ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_log(lines: DataFrame, path: str) -> None:
    """Overwrite a text log. Files are named in partition order, so a sorted input stays sorted."""
    spark = lines.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with settings(
        spark, {conf_key: str(min(int(spark.conf.get(conf_key)), MAX_LOG_FILES))}
    ):
        replace_folder(spark, path, lines.select("line").write.text)


def read_location_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of location files, one per space, into the location_lines schema.

    Spark skips empty files, but each still represents a space, so it is returned as one blank line.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder).select(
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = with_row_number(
        lines, ["file_name"], ["file_block_start", "place"], "position"
    )
    file_names = spark.createDataFrame(Folder(spark, folder).names(), "string").toDF(
        "file_name"
    )
    line_no = (F.zeroifnull("position") + 1).alias("line_no")
    return (
        file_names.join(lines, "file_name", "left")
        .select("file_name", line_no, "line")
        .fillna("")
    )


def land_batch(lines: DataFrame, folder: str, batch_name: str) -> None:
    """Write a batch of ``line`` values to the landing folder as text, partitioned by ``topic``.

    The files are published together atomically, and an existing batch is never rewritten.
    """
    writer = (
        lines.select("topic", "line")
        .hint("rebalance", "topic")
        .write.partitionBy("topic")
    )
    Folder(lines.sparkSession, folder).publish_once(f"batch={batch_name}", writer.text)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line in a landing folder, along with its topic."""
    if not Folder(spark, folder).exists():
        return empty_dataframe(spark, "topic STRING, line STRING")
    topic = F.regexp_extract("_metadata.file_path", r"/topic=([^/]*)/[^/]*\z", 1)
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.select(topic.alias("topic"), F.col("value").alias("line"))


def read_landing_stream(
    spark: SparkSession, folder: str, whole_batches: bool = False
) -> DataFrame:
    """Stream files from a landing folder using the landed_lines schema.

    ``landed_at`` is the micro-batch timestamp. Unlike file modification time, it never decreases
    and stays the same when a batch is replayed after a failure. Files may be of any size, so their
    splits are read in parallel and ``line_no`` is null. Micro-batch size is capped unless
    ``whole_batches`` is set, in which case files that landed together are read together.
    """
    rate_limit_options = (
        {} if whole_batches else {"maxBytesPerTrigger": max_batch_bytes(spark)}
    )
    reader = spark.readStream.options(**rate_limit_options)
    return reader.text(
        Folder(spark, folder).create().path, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.current_timestamp().alias("landed_at"),
        F.col("value").alias("line"),
    )


def write_listing(locations: DataFrame, path: str) -> None:
    """Overwrite the listing with lines of the form ``space sensor x y municipality privacy``."""
    writer = conform_to_schema(locations, schemas.LOCATION_LISTING).write.options(
        **_LISTING_CSV_OPTIONS
    )
    replace_folder(locations.sparkSession, path, writer.csv)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing. Empty coordinates become null; an empty ``privacy`` stays an empty string."""
    reader = spark.read.schema(schemas.LOCATION_LISTING).options(**_LISTING_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST").fillna({"privacy": ""})
