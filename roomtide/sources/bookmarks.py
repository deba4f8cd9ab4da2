"""Bookmarks for incremental processing, so that a rerun only processes a table's new rows."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.sources.folders import Folder
from roomtide.sources.tables import SCRATCH_WRITE_OPTIONS, write_table


class Bookmark(NamedTuple):
    """A table's high-water mark (latest arrival time, in microseconds) and row count when read.

    New rows may have the same arrival time as the high-water mark, so the boundary rows that were
    already processed are saved to a folder and excluded from the next run.
    """

    newest: int | None = None
    row_count: int = 0
    last_rows: str | None = None

    @classmethod
    def at_end_of(
        cls, table: DataFrame, arrival_col: str, folder: Folder
    ) -> "Bookmark":
        high_water_mark, row_count = table.agg(
            F.unix_micros(F.max(arrival_col)), F.count("*")
        ).first()
        if not row_count:
            return cls()
        boundary_rows = table.filter(
            F.col(arrival_col) == F.timestamp_micros(F.lit(high_water_mark))
        )
        folder_name = uuid4().hex
        write_table(boundary_rows, (folder / folder_name).path, **SCRATCH_WRITE_OPTIONS)
        return cls(high_water_mark, row_count, folder_name)

    def rest_of(self, table: DataFrame, arrival_col: str, folder: Folder) -> DataFrame:
        """Return the rows added since the bookmark. Old rows may have been deleted in the meantime.

        New rows with an arrival time before the bookmark are indistinguishable from processed
        rows, so they raise an error rather than being silently skipped.
        """
        if not self.row_count:
            return table
        arrival_ts = F.col(arrival_col)
        high_water_mark = F.timestamp_micros(F.lit(self.newest))
        boundary_rows = folder.spark.read.schema(table.schema).parquet(
            (folder / self.last_rows).path
        )
        if (
            table.filter(arrival_ts < high_water_mark).count()
            > self.row_count - boundary_rows.count()
        ):
            raise ValueError(
                f"new rows have an earlier {arrival_col} than the last run's newest"
            )
        return table.filter(arrival_ts > high_water_mark).union(
            table.filter(arrival_ts == high_water_mark).exceptAll(boundary_rows)
        )
