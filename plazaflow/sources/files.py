"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can access."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Create an empty file if it doesn't already exist."""
        self._fs.createNewFile(self._path)

    def new_folder(self, name: str) -> "OwnFolder":
        """Create a subdirectory, raising ``FileExistsError`` if the path already exists."""
        return OwnFolder(self.spark, f"{self.path}/{name}")


class OwnFolder(Location):
    """A directory created by the current run. These are the only paths this module can delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
