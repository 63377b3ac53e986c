"""An archive of CSV files stored as a header table and a record table."""

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bool_or, col, concat, lit, when

from tillcast.frames import collect_settings
from tillcast.functions import csv_fields
from tillcast.operators.ranking import row_index_in_partition
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.csv import LOOSE_RECORDS


class CsvArchive:
    """Restores CSV files from their archived headers and records.

    ``listing`` has file_path and header_text; ``records`` has file_path and record_text.
    """

    def __init__(self, listing: DataFrame, records: DataFrame):
        self.listing = listing
        self.records = records

    @cached_property
    def headers(self) -> dict[str, str]:
        """The header line of each file, keyed by path."""
        return dict(
            collect_settings(self.listing["file_path", "header_text"], "The file list")
        )

    def restore(self, paths: Iterable[str], root: str) -> None:
        """Write each requested file under ``root`` as a directory of unordered part files.

        Paths missing from the archive are skipped and left for the downstream reader to report.
        """
        archived_paths = sorted(self.headers.keys() & set(paths))
        restore_tasks = [
            partial(self._restore_file, path, files.safe_join(root, path))
            for path in archived_paths
        ]
        run_concurrently(self.records.sparkSession, restore_tasks)

    def _restore_file(self, path: str, uri: str) -> None:
        header = self.headers[path]
        text = col("record_text")
        records = self.records.filter(col("file_path") == path).select(text)
        # In line-delimited text, an unclosed quote could consume later records, and a newline
        # outside valid quotes would split a record. Store these unchanged in a Parquet sidecar.
        needs_sidecar = ~csv_fields.is_well_quoted(text) & (
            text.contains("\n") | csv_fields.ends_inside_quotes(text)
        )
        observation = Observation()
        observed_df = records.observe(
            observation, bool_or(needs_sidecar).alias("has_loose")
        )
        # Add a blank line, which readers skip, so even an empty file gets a part with a header.
        blank_line = records.sparkSession.range(0, 1, 1, 1).select(lit(""))
        header_prefix = when(row_index_in_partition() == 0, header + "\n").otherwise("")
        output_df = (
            observed_df.filter(~needs_sidecar)
            .union(blank_line)
            .select(concat(header_prefix, text))
        )
        output_df.write.option("maxRecordsPerFile", 0).text(uri)
        if observation.get.get("has_loose"):
            records.filter(needs_sidecar).write.parquet(files.join(uri, LOOSE_RECORDS))
