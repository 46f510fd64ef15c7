"""Ingestion tracking: the export files loaded into each destination, and the files and lines that were rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.session import materialize
from adlens.sources import exports
from adlens.warehouse.store import Route, Snapshot, Table, Update

_FILE_COLUMNS = ("file_id", "platform", "file_name", "received_at")


def identity_mapping(*columns: str) -> dict[str, str]:
    """Return a route's column mapping that maps each column to itself."""
    return {column: column for column in columns}


class IngestionLog:
    """Tracks the loaded files and quarantined records of one destination.

    Each destination has its own log, so the same file can be loaded into several destinations independently.
    """

    def __init__(self, destination: str) -> None:
        self.loaded_files = Table(f"{destination}_loaded_files")
        self.quarantined_files = Table(f"{destination}_quarantined_files")
        self.quarantined_lines = Table(f"{destination}_quarantined_lines")

    def load(
        self, update: Update, files: DataFrame, valid_routes: Sequence[Route]
    ) -> dict[Table, DataFrame]:
        """Read new files in one pass, append their valid lines via ``valid_routes``, and quarantine the rest.

        The files are marked as loaded in the same update, which prevents duplicate and partial loads.
        Returns the rows appended to each table.
        """
        rejected_line_columns = identity_mapping("file_id", "line_no", "platform") | {
            "reason": "fault.reason",
            "column_name": "fault.column_name",
            "line": "line",
        }
        rejected_file_columns = identity_mapping(*_FILE_COLUMNS) | {
            "content": "line",
            "status": "status",
        }
        audit_routes = [
            Route(self.loaded_files, "line_no = 1", identity_mapping(*_FILE_COLUMNS)),
            Route(
                self.quarantined_files, "status != 'accepted'", rejected_file_columns
            ),
            Route(self.quarantined_lines, "fault IS NOT NULL", rejected_line_columns),
        ]
        return update.append_routed(
            exports.parse_files(self._new_files(update, files)),
            [*audit_routes, *valid_routes],
        )

    def _new_files(self, snapshot: Snapshot, files: DataFrame) -> DataFrame:
        """Return the files whose ID has not been loaded. Identical content with a different ID counts as a new file."""
        if not snapshot.has(self.loaded_files):
            return files
        # Anti-join on IDs only, so that a small incremental load does not shuffle the contents of already loaded files.
        new_ids_df = files.select("file_id").join(
            snapshot.read(self.loaded_files), "file_id", "left_anti"
        )
        return files.join(materialize(new_ids_df), "file_id", "left_semi")
