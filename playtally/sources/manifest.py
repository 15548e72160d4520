"""Metadata about a stored log that can be read without opening its data files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from playtally.sources import files


@dataclass(frozen=True)
class Manifest:
    """Metadata that the landing and archive jobs store in a log's directory. Dates and times are ISO strings.

    Versions alternate between two files, so an interrupted write leaves the previous version intact.
    """

    version: int = 0

    # The landed schema and each partition's latest load time. `latest_loads` is None while landing is in progress.
    schema: dict | None = None
    latest_loads: Mapping[str, str] | None = None

    # The number of archive moves, the total rows archived, and the exclusive upper bound on those rows' dates.
    moves: int = 0
    archived_rows: int = 0
    archived_before: str | None = None

    # Partitions whose copy to the archive has started. The next move includes them regardless of its cutoff.
    copying: Sequence[str] = ()

    # Partitions that count as archived but may not have been deleted yet. Readers exclude them.
    moving: Sequence[str] = ()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Read the latest manifest of the log at `path`, or return an empty one if there is none."""
        if not files.exists(spark, f"{path}/_manifest"):
            return cls()
        payloads = [
            files.read_json(spark, f"{path}/_manifest/{slot}.json") or {}
            for slot in range(2)
        ]
        return max(
            (cls(**payload) for payload in payloads),
            key=lambda manifest: manifest.version,
        )

    def amend(self, spark: SparkSession, path: str, **changes: object) -> Manifest:
        """Write and return the next version, with `changes` applied."""
        updated = replace(self, version=self.version + 1, **changes)
        files.write_json(
            spark, f"{path}/_manifest/{updated.version % 2}.json", asdict(updated)
        )
        return updated
