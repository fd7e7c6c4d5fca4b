"""Small-file operations on any file system accessible to the Spark session."""

from pyspark.sql import SparkSession

from feedsift.errors import MissingInputError


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return the path or glob, or raise ``MissingInputError`` if it matches nothing."""
    if not path_exists(spark, pattern):
        raise MissingInputError(f"Nothing found at {pattern}")
    return pattern


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified path, including its scheme."""
        return self._system.makeQualified(self._locate("")).toString()

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob."""
        return len(
            self._system.listStatus(
                self._locate(""), self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            )
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.holds(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory."""
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")
