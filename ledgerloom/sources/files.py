"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """Small-file access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._temporary: list[str] = []

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def count(self, pattern: str) -> int:
        fs, hadoop_path = self._locate(pattern)
        return len(fs.globStatus(hadoop_path) or ())

    def matching(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a temporary file and rename it to `path`; raise FileExistsError if `path` exists.

        Concurrent writes are detected only if the file system's rename is atomic and fails on an
        existing target, as on HDFS.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._hadoop.Path(hadoop_path.getParent(), f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def create_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_temporary_folder(self, path: str) -> None:
        """Create a new folder and register it for deletion on application exit."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._temporary.append(path)

    def remove(self, path: str) -> None:
        """Delete `path`, which must be at or under a temporary folder created by this instance."""
        if not any(
            f"{path}/".startswith(f"{temp_folder}/") for temp_folder in self._temporary
        ):
            raise PermissionError(path)
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
