"""Small-file I/O and directory listings on any file system available to the Spark session."""

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession


def child(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Files:
    """Hadoop FileSystem wrapper for uniform access to local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self.resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Hash every file's path, size and modification time to detect input changes."""
        fs, hadoop_path = self.resolve(path)
        listing = fs.listFiles(hadoop_path, True)
        entries = []
        while listing.hasNext():
            file = listing.next()
            entries.append(
                [file.getPath().toString(), file.getLen(), file.getModificationTime()]
            )
        return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(path))

    def create_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically. The path must not already exist."""
        fs, hadoop_path = self.resolve(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".{hadoop_path.getName()}.draft"
        )
        stream = fs.create(temp_path, True)
        try:
            stream.write(bytearray(json.dumps(value, indent=1).encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was created by another run")
