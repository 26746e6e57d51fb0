"""Helpers for small metadata files on the cluster's shared file system: HDFS, an object store or a mount."""

import json
from bisect import bisect_left
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as normalized by the file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/coppice-{uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically so that readers never see partial content. Never overwrite an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rsplit('/', 1)[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, value) -> None:
    create_file_atomically(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def find_last_file_number(
    spark: SparkSession, folder: str, suffix: str, first: int
) -> int:
    """Return the highest number among files numbered consecutively from ``first``, or ``first - 1`` if none exist.

    Uses exponential search instead of a directory listing: a million files take about 40 existence checks.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not fs.exists(hadoop_path.suffix(f"/{number}{suffix}"))

    search_span = next(
        2**power for power in count() if is_missing(first + 2**power - 1)
    )
    return (
        bisect_left(
            range(first + search_span),
            True,
            lo=first + search_span // 2,
            key=is_missing,
        )
        - 1
    )
