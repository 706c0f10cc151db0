"""Directory operations through the Hadoop FileSystem API, which PySpark does not expose publicly."""

from pyspark.sql import SparkSession

from txnrisk.session import get_unique_work_dir


class Directory:
    """A directory that may not exist yet. Names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def create(self, name: str = "") -> str:
        """Create this directory or the named subdirectory if it is missing, and return its path."""
        self._files.mkdirs(self._hadoop_path(self / name))
        return self / name

    def names_in(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory, or an empty list if it is missing."""
        if not self.contains(name):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self / name))
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subdirectory. The target must not already exist."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")


class TempDirectory(Directory):
    """A uniquely named temporary directory under the shared directory. The library deletes no other directories."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_unique_work_dir(spark, "scratch"))
        self.create()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path(self.path), True)
