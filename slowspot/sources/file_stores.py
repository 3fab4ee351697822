"""Stores that list one folder and read one file. They are called from tasks.

Paths are relative to the store's top and start with ``/``. A client for a hosted workspace needs
only the same two methods to be scanned in the same way.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyarrow import fs

from slowspot.vocabulary import DIRECTORY, NOTEBOOK

# The file extensions that mark a notebook, with its language.
LANGUAGES = {".py": "python", ".sql": "sql", ".scala": "scala", ".r": "r"}


class Entry(NamedTuple):
    """One object in a folder."""

    name: str
    object_type: str
    language: str | None = None


class FileStore(Protocol):
    """Both methods report a failure by raising; ``FileNotFoundError`` stands for a missing path."""

    def list(self, folder: str) -> Iterator[Entry]:
        """The objects directly in a folder, whatever their names."""

    def read(self, path: str) -> bytes:
        """The whole content of a notebook."""


@dataclass(frozen=True)
class MountedStore:
    """A folder that is mounted at the same place on every executor.

    Links to folders are not entered, since they can form loops.
    """

    top: str

    def list(self, folder: str) -> Iterator[Entry]:
        """Stream a folder's entries, so that its size does not matter."""
        with os.scandir(self._locate(folder)) as found:
            for item in found:
                name = item.name.decode(errors="replace")
                is_file = os.path.isfile(item) if item.is_symlink() else item.is_file()
                yield _make_entry(name, item.is_dir(follow_symlinks=False), is_file)

    def read(self, path: str) -> bytes:
        """Read a file."""
        with open(self._locate(path), "rb") as file:
            return file.read()

    def _locate(self, path: str) -> bytes:
        """Names are UTF-8, whatever the executor's locale."""
        return (self.top + path).encode()


@dataclass(frozen=True)
class ArrowStore:
    """A folder on any file system that Arrow reaches by URI, such as S3, GCS or HDFS."""

    uri: str

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def list(self, folder: str) -> Iterator[Entry]:
        """List a folder."""
        file_system, top = self._connection
        for item in file_system.get_file_info(
            fs.FileSelector(top + folder.rstrip("/"))
        ):
            yield _make_entry(
                item.base_name, item.type == fs.FileType.Directory, item.is_file
            )

    def read(self, path: str) -> bytes:
        """Read a file."""
        file_system, top = self._connection
        with file_system.open_input_stream(top + path, compression=None) as stream:
            return stream.read()


def open_store(location: str) -> FileStore:
    """The store for a URI or a mounted path."""
    return (
        ArrowStore(location)
        if "://" in location
        else MountedStore(os.path.abspath(location))
    )


def _make_entry(name: str, is_directory: bool, is_file: bool) -> Entry:
    if is_directory:
        return Entry(name, DIRECTORY)
    _, dot, extension = name.rpartition(".")
    language = LANGUAGES.get(dot + extension.lower())
    return (
        Entry(name, NOTEBOOK, language) if is_file and language else Entry(name, "FILE")
    )
