"""Small-file I/O and folder listings for any Hadoop file system configured on the cluster."""

import re
import uuid
from collections.abc import Collection, Iterator
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a file or folder name with a random suffix, to avoid collisions between attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def escape_path_segment(text: str) -> str:
    """Percent-encode text as a path segment not hidden from Spark. Empty text becomes `%`."""
    escaped = quote(text, safe="") or "%"
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


def original_name(segment: str) -> str:
    """Decode a path segment produced by `escape_path_segment`."""
    return "" if segment == "%" else unquote(segment)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """Wraps the Hadoop FileSystem for `path`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_folders: set[str] = set()
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def hidden(self, path: str) -> Iterator[str]:
        """Yield non-empty files and folders at or below `path` whose names start with `_` or `.`."""
        root = self._path(path)
        if root.getName().startswith(("_", ".")) and self._system.isFile(root):
            yield path
        parent_glob = escape_glob(path.rstrip("/"))
        while self._system.globStatus(self._path(f"{parent_glob}/*")):
            for entry in self._system.globStatus(self._path(f"{parent_glob}/[_.]*")):
                if self.size(hidden_path := entry.getPath().toString()):
                    yield hidden_path
            parent_glob += "/*"

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, data: bytes) -> None:
        """Create a file atomically by writing to a staging path and renaming it."""
        staging_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(data)
        finally:
            stream.close()
        self.rename(staging_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising FileExistsError if the target exists.

        If two folders are concurrently renamed to the same target, only one rename succeeds.
        """
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not rename {source} to {target}")
        # If the target folder was created after the check above, Hadoop moves the source into it.
        if self.exists(nested_path := f"{target}/{source.rpartition('/')[2]}"):
            self._system.rename(self._path(nested_path), self._path(source))
            raise FileExistsError(target)

    def new_folder(self, parent: str, prefix: str, temporary: bool = False) -> str:
        """Create a uniquely named folder. If `temporary`, it is deleted on application exit."""
        folder = f"{parent.rstrip('/')}/{generate_unique_name(prefix)}"
        self._system.mkdirs(self._path(folder))
        self._own_folders.add(folder)
        if temporary:
            self._system.deleteOnExit(self._path(folder))
        return folder

    def discard_own_folders(self, keep: Collection[str]) -> None:
        """Delete the folders created by this instance, except those in `keep`."""
        for folder in self._own_folders.difference(keep):
            self._system.delete(self._path(folder), True)
            self._own_folders.remove(folder)
