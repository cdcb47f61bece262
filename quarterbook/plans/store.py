"""Storage paths for a deployment's files and tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Store:
    """The standard storage layout under a root folder."""

    root: str

    @property
    def raw(self) -> str:
        """Path to the unmodified source files."""
        return f"{self.root}/raw"

    @property
    def state(self) -> str:
        """Path to the ingest state, which tracks each ingested resource."""
        return f"{self.root}/state"

    @property
    def silver(self) -> str:
        """Path to the cleaned ledger, stored as Parquet partitioned by fiscal year."""
        return f"{self.root}/silver"

    @property
    def manifest(self) -> str:
        """Path to the manifest of columns dropped from silver."""
        return f"{self.root}/metadata/dropped_columns.txt"

    @property
    def results(self) -> str:
        """Path to the exported query results."""
        return f"{self.root}/query-results"

    @property
    def reports(self) -> str:
        """Path to the reports of rejected records, with one table per issue type and run."""
        return f"{self.root}/reports"
