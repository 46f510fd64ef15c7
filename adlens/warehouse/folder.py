"""Directory listing and small text file I/O on any file system Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._path_class(path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        directory = self._resolve(name)
        if not self._files.exists(directory):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(directory)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def move(self, name: str, new_name: str) -> None:
        """Move a directory to ``new_name``, which must not already exist."""
        target_path = self._resolve(new_name)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._resolve(name), target_path):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
