"""Plain files in the cluster's shared storage, written and read inside tasks."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a local path or a URI such as file:, hdfs: or s3:."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), unquote(parts.path)
    return fs.FileSystem.from_uri(path)


def create(path: str):
    """A new file at ``path`` to write to, with its folders."""
    files, name = locate(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def open_mapped(path: str):
    """The file at ``path`` for random access; memory-mapped where the storage is a local or mounted disk."""
    files, name = locate(path)
    return files.open_input_file(name)
