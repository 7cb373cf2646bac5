"""Folder listings and small control files on any file system that Spark is configured for."""

import json
import uuid

from pyspark.sql import SparkSession

# Folders created by this process. Only these can be deleted by remove_if_own.
_managed_folders: set[str] = set()


class HadoopPath:
    """A path on a Hadoop file system, such as a local folder, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the latest modification time of the file or the folder's entries, in epoch milliseconds."""
        return max(
            (
                status.getModificationTime()
                for status in self._files.listStatus(self._path)
            ),
            default=0,
        )

    def listing(self) -> list[tuple[str, int, int]]:
        """Return (name, size in bytes, modification time) for each entry in the folder, sorted by name."""
        statuses = self._files.listStatus(self._path)
        return sorted(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in statuses
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_own_folder(self) -> None:
        """Create the folder and register it as managed by this process. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self.make_folder()
        _managed_folders.add(self.qualified())

    def remove_if_own(self) -> bool:
        """Delete the folder if this process created it with :meth:`make_own_folder`. Return whether it was deleted."""
        if self.qualified() not in _managed_folders:
            return False
        _managed_folders.remove(self.qualified())
        return self._files.delete(self._path, True)

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its path. Only the subfolder is deleted on application exit."""
        path = f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}"
        temp_folder = HadoopPath(self._spark, path)
        temp_folder.make_folder()
        self._files.deleteOnExit(temp_folder._path)
        return path

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class MetadataLog:
    """An append-only log of sequentially numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def entries(self) -> list[dict]:
        return list(map(self._read, self._names()))

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        names = self._names()
        return self._read(names[-1]) if names else {}

    def add(self, entry: dict) -> None:
        HadoopPath(
            self._spark, f"{self._folder}/{len(self._names()):010d}.json"
        ).create_text(json.dumps(entry))

    def _names(self) -> list[str]:
        return [
            name
            for name in HadoopPath(self._spark, self._folder).names()
            if name.endswith(".json")
        ]

    def _read(self, name: str) -> dict:
        return json.loads(HadoopPath(self._spark, f"{self._folder}/{name}").read_text())
