"""Versioned model storage.

A model consists of several artifacts, such as a scaler and a classifier. They are written to a new folder, which
becomes the current version only once a commit references it. Readers therefore never see a mix of two versions, and a
failed save leaves the previous model in place. Versions are immutable and never deleted.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tickertone.sources.commits import CommitLog


class ModelVersion(NamedTuple):
    """A published model version, with its artifacts in ``folder`` and its metadata in ``facts``."""

    version: int
    folder: str
    facts: dict


class ModelStore:
    """A versioned store for one model, with artifacts in the ``versions`` subfolder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = str(folder).rstrip("/")
        self._log = CommitLog(spark, self._folder)

    def publish(
        self, write_artifacts: Callable[[str], object], **metadata
    ) -> ModelVersion:
        """Write a new version with ``write_artifacts`` and make it current. ``metadata`` must be JSON-serialisable."""
        subfolder = f"versions/{uuid.uuid4().hex}"
        write_artifacts(f"{self._folder}/{subfolder}")
        return self.open(self._log.append({"parts": subfolder, "facts": metadata}))

    def open(self, version: int | None = None) -> ModelVersion:
        """Return the given version (numbered from 1), or the current one by default."""
        resolved_version = self._log.latest() if version is None else version
        record = self._log.read(resolved_version)
        if record is None:
            requested = "model" if version is None else f"version {version}"
            raise FileNotFoundError(f"{self._folder} holds no {requested}.")
        return ModelVersion(
            resolved_version, f"{self._folder}/{record['parts']}", record["facts"]
        )

    def history(self) -> list[ModelVersion]:
        """Return all versions, oldest first."""
        return [self.open(version) for version in range(1, self._log.latest() + 1)]

    def restore(self, version: int) -> ModelVersion:
        """Roll back to an earlier model by committing a new version that references its artifacts."""
        source = self.open(version)
        subfolder = source.folder.removeprefix(f"{self._folder}/")
        metadata = source.facts | {"restored_from": version}
        return self.open(self._log.append({"parts": subfolder, "facts": metadata}))
