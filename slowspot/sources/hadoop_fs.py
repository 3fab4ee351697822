"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_lasting: dict[str, "OwnFolder"] = {}


class OwnFolder:
    """A uniquely named directory under ``parent``. The library never deletes other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.uri = qualified(spark, f"{parent}/{self.name}")
        self._spark = spark
        self._file_system, self._path = _locate(spark, self.uri)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion at application exit. It must already exist."""
        self._file_system.deleteOnExit(self._path)

    def remember(self) -> None:
        """Register the directory with :func:`remove_if_owned` for the application's lifetime."""
        _lasting[self.name] = self

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the directory."""
        self._file_system.create(
            _locate(self._spark, f"{self.uri}/{marker}")[1]
        ).close()

    def is_marked(self, marker: str) -> bool:
        """Return whether the given marker file exists (see :meth:`mark`)."""
        return self._file_system.exists(_locate(self._spark, f"{self.uri}/{marker}")[1])


def remove_if_owned(name: str) -> None:
    """Delete the named directory only if this application created and registered it."""
    if folder := _lasting.pop(name, None):
        folder.remove()


def qualified(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that catalogs and writers resolve the same location."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the :func:`qualified` URI with percent-encoding, as non-Hadoop libraries expect."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)


def list_committed_folders(
    spark: SparkSession, parent: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """List the names of directories in ``parent`` with a marker file (``_SUCCESS`` by default)."""
    file_system, marker_glob = _locate(spark, f"{parent}/*/{marker}")
    statuses = file_system.globStatus(marker_glob) or []
    return [status.getPath().getParent().getName() for status in statuses]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path that matches a glob pattern."""
    file_system, glob_path = _locate(spark, pattern)
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a directory."""
    file_system, path = _locate(spark, folder)
    return file_system.getContentSummary(path).getLength()


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
