"""Read and write Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtide.session import settings
from roomtide.sources import schemas
from roomtide.sources.folders import Folder, replace_folder

type Schema = str | StructType

# Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamps.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Writer options that favor write speed over file size, for tables read only once or twice.
SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a data folder, each a file or folder named ``<table>.parquet``.

    Timestamps stored without a time zone are read as UTC.
    """

    spark: SparkSession
    data_dir: str

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.data_dir, name))

    @property
    def readings(self) -> DataFrame:
        return self.read("readings", schemas.READINGS)

    @property
    def raw_log(self) -> DataFrame:
        return self.read("raw_log", schemas.RAW_LOG)

    @property
    def topic_messages(self) -> DataFrame:
        return self.read("topic_messages", schemas.TOPIC_MESSAGES)

    @property
    def landed_lines(self) -> DataFrame:
        return self.read("landed_lines", schemas.LANDED_LINES)

    @property
    def location_lines(self) -> DataFrame:
        return self.read("location_lines", schemas.LOCATION_LINES)

    @property
    def sensors(self) -> DataFrame:
        return self.read("sensors", schemas.SENSORS)

    @property
    def spaces(self) -> DataFrame:
        return self.read("spaces", schemas.SPACES)

    @property
    def health_checks(self) -> DataFrame:
        return self.read("health_checks", schemas.HEALTH_CHECKS)

    @property
    def maintenance_log(self) -> DataFrame:
        return self.read("maintenance_log", schemas.MAINTENANCE_LOG)


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Inputs and outputs share a naming scheme so jobs can be chained."""
    return f"{folder}/{name}.parquet"


def column_names(schema: Schema) -> list[str]:
    """Return the schema's column names in order."""
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema."""
    return df.to(StructType.fromDDL(schema))


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, *partition_by: str, **options: str) -> None:
    """Write a table to a new or empty folder."""
    with settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
            path
        )


def overwrite_table(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite a table via a staging folder and return a DataFrame that reads the new table."""
    path = table_path(folder, name)
    replace_folder(
        df.sparkSession,
        path,
        lambda staging_path: write_table(df, staging_path, *partition_by),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> bool:
    """Idempotently append a batch to a table. Return False if ``batch_id`` was already written."""
    return Folder(df.sparkSession, path).publish_once(
        f"batch={batch_id}",
        lambda staging_path: write_table(df, staging_path, *partition_by),
    )


def read_batches(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all appended batches, or return an empty DataFrame if the table does not exist."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))
