"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._root).toUri().toString()

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._child(name))

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._root)

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named `<prefix><number>`."""
        listing = (
            self._printed(self._system.listStatus(self._root)) if self.exists() else ""
        )
        return sorted(map(int, re.findall(rf"/{re.escape(prefix)}(\d+)[,}}]", listing)))

    def days(self, name: str) -> list[str]:
        """Return the sorted `YYYY/MM/DD` folders under a subfolder without listing their contents."""
        matches = self._system.globStatus(self._child(f"{name}/[0-9]*/[0-9]*/[0-9]*"))
        return sorted(re.findall(r"/(\d{4}/\d\d/\d\d)[,}]", self._printed(matches)))

    def head(self, name: str, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the start of a file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _printed(self, statuses) -> str:
        # Formatting the array as `{path,path}` takes one JVM call instead of three per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
