"""Versioned artifacts in a directory. Versions are immutable, so they are safe to read while a new one is added."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillflow.sources import files


@dataclass(frozen=True)
class VersionStore:
    """A single-writer store of versions numbered from 1. A version becomes visible only once it is fully saved."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the directory path for ``version``."""
        return f"{self.path}/version_{version}"

    def latest(self, known_version: int | None = None) -> int | None:
        """Return the latest published version, or ``None``. Passing ``known_version`` avoids listing all versions."""
        if known_version is None:
            attempted_versions = files.numbered_folders(
                self.spark, self.path, "version"
            )
            return next(filter(self._published, reversed(attempted_versions)), None)
        while self._published(known_version + 1):
            known_version += 1
        return known_version

    def add(self, save: Callable[[str], None]) -> int:
        """Call ``save`` with the next version's directory, then publish that version and return its number."""
        version = (self.latest() or 0) + 1
        save(self.folder(version))
        files.write_text(self.spark, f"{self.folder(version)}/_PUBLISHED", "")
        return version

    def _published(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder(version)}/_PUBLISHED")
