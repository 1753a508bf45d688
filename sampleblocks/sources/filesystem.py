"""Path utilities for any Hadoop-compatible file system.

Existing data is never overwritten. Output is written to a hidden staging directory and then renamed, so a path
either holds a complete result or does not exist. An interrupted job needs no other state to resume.
"""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Matches the names that Spark's readers do not treat as hidden.
VISIBLE_GLOB = "[^_.]*"

_SETTINGS_FILE = "_settings.json"


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def escape(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` exists, before any output is computed."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match ``pattern``, in code-point order."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, because fetching them individually costs several Py4J calls each.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder, excluding marker files and other entries that Spark treats as hidden."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    return [base_name(path) for path in glob(spark, folder, VISIBLE_GLOB)]


def list_input_files(df: DataFrame) -> list[str]:
    """List a DataFrame's input files in the same path format as :func:`glob`."""
    return sorted(unquote(uri.replace(":///", ":/", 1)) for uri in df.inputFiles())


def filter_by_content_prefix(
    spark: SparkSession, files: Sequence[str], prefix: bytes
) -> list[str]:
    """Return the files whose content starts with ``prefix``."""

    def read_prefix(file: str) -> bytes:
        fs, hadoop_path = _get_fs_and_path(spark, file)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(len(prefix)))

    return [file for file in files if read_prefix(file) == prefix]


def set_ascending_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set ascending modification times, one second apart, so that a file stream reads the paths in order.

    All paths must be on the same file system.
    """
    if not paths:
        return
    fs, _ = _get_fs_and_path(spark, paths[0])
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    for mtime_seconds, path in enumerate(paths, int(time.time()) - len(paths)):
        fs.setTimes(path_class(path), 1000 * mtime_seconds, -1)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_all(spark: SparkSession, moves: dict[str, str]) -> None:
    """Rename each source path in ``moves`` to its target. All paths must be on the same file system."""
    if not moves:
        return
    fs, _ = _get_fs_and_path(spark, next(iter(moves)))
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    for source, target in moves.items():
        if not fs.rename(path_class(source), path_class(target)):
            raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file; fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file; fails if it exists."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the path, size and modification time of every file at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_stats = []
    pending = [fs.getFileStatus(hadoop_path)]
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            file_stats.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return hashlib.sha256(repr([path, *sorted(file_stats)]).encode()).hexdigest()[:16]


def _remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use on folders that this module created in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent``, and delete anything left there on exit."""
    path = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        _remove_own(spark, path)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``target``, and rename it to ``target`` on success.

    Fails if ``target`` exists. A staging directory left behind by a killed job is invisible to readers.
    """
    require_absent(spark, target)
    with temporary_folder(
        spark, qualify_path(spark, target).rpartition("/")[0]
    ) as staging_dir:
        yield staging_dir
        require_absent(spark, target)
        rename_all(spark, {staging_dir: target})
    # If a concurrent writer just published the target, the rename nests the staging directory instead of failing.
    if exists(spark, f"{target}/{base_name(staging_dir)}"):
        raise FileExistsError(f"another job wrote {target} at the same time")


def init_output_folder(spark: SparkSession, folder: str, **settings: Any) -> None:
    """Initialize a job's output folder, or verify that it was initialized with the same settings.

    This prevents a resumed job from mixing its output with another job's.
    """
    if not exists(spark, f"{folder}/{_SETTINGS_FILE}"):
        with publishing(spark, folder) as staging_dir:
            write_json(spark, f"{staging_dir}/{_SETTINGS_FILE}", settings)
    elif (saved_settings := read_job_settings(spark, folder)) != settings:
        raise FileExistsError(
            f"{folder} was started with {saved_settings}, not with {settings}"
        )


def read_job_settings(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the settings saved by :func:`init_output_folder`."""
    return read_json(spark, f"{folder}/{_SETTINGS_FILE}")


class VersionPublisher:
    """Publishes successive versions of a result and cleans up its own obsolete versions.

    Versions from an earlier run are never deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._published: set[str] = set()

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Publish the next version with :func:`publishing` and track it for cleanup."""
        with publishing(self._spark, target) as staging_dir:
            yield staging_dir
        self._published.add(target)

    def keep_only(self, retained_paths: Iterable[str]) -> None:
        """Delete all versions published by this instance except ``retained_paths``."""
        for path in self._published.difference(retained_paths):
            _remove_own(self._spark, path)
            self._published.remove(path)
