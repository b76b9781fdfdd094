"""Small, immutable commit records written atomically by streams, model stores and searches."""

import json
import uuid

from pyspark.sql import SparkSession

from tickertone.sources import folders


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Return the record at ``path``, or None if it does not exist."""
    payload = folders.read_text(spark, f"{path}/record")
    return None if payload is None else json.loads(payload)


def write_record_if_absent(spark: SparkSession, path: str, record: dict) -> bool:
    """Write ``record`` to ``path`` if none exists, and return whether the stored record matches it.

    The record is written to a unique staging directory, which is then renamed. A rename never overwrites a non-empty
    directory, so exactly one of two concurrent writers succeeds.
    """
    payload = json.dumps(record)
    staging_dir = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    folders.write_text(spark, f"{staging_dir}/record", payload)
    folders.rename(spark, staging_dir, path)
    committed_payload = folders.read_text(spark, f"{path}/record")
    if committed_payload is None:
        raise FileExistsError(f"{path} exists but holds no record.")
    return committed_payload == payload


class CommitLog:
    """An append-only log in a ``_commits`` subdirectory, with consecutive versions starting at 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/_commits"
        self._seen = 0

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses exponential search to avoid a directory listing."""
        version, stride = self._seen, 1
        while stride:
            if folders.exists(self._spark, f"{self._path(version + stride)}/record"):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        self._seen = version
        return version

    def read(self, version: int) -> dict | None:
        """Return the record for ``version``, or None if it does not exist."""
        return read_record(self._spark, self._path(version))

    def commit(self, version: int, record: dict) -> bool:
        """Commit ``record`` as the successor of ``version - 1``. Return False on a conflict with another writer."""
        return write_record_if_absent(self._spark, self._path(version), record)

    def append(self, record: dict) -> int:
        """Append a record that is independent of earlier commits, retrying on conflict, and return its version."""
        while not self.commit(version := self.latest() + 1, record):
            pass
        return version

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010}"
