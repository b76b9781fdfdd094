"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder rather than a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [child.getPath().getName() for child in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute path with a scheme, using the session's Hadoop configuration."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def get_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a ``qualify_path`` result to an Arrow file system and a path within it, for use on executors."""
    scheme, _, location = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed. Fail if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, folder: str, path: str) -> None:
    """Rename a fully written ``folder`` to ``path``, unless the target already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    if not (
        fs.exists(target)
        or fs.rename(_resolve_hadoop_path(spark, folder)[1], target)
        or fs.exists(target)
    ):
        raise OSError(f"Could not rename {folder} to {path}.")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder under ``parent``. It is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)
