"""Utilities for small files and folders on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file of ``df`` as ``path``, using Spark's cached file listing."""
    spark = df.sparkSession
    # Keep the paths in the JVM, since fetching them into Python would cost one Py4J call per path.
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


class SharedPath:
    """A path on local disk, HDFS or an object store, for manifests and other files of bounded size."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(location)
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def hidden_names(self) -> list[str]:
        """Return the names of hidden files, which Spark's readers skip, at this file or folder path."""
        path_status = self._fs.getFileStatus(self._path)
        statuses = (
            self._fs.listStatus(self._path, self._hadoop.GlobFilter("[._]*"))
            if path_status.isDirectory()
            else [path_status]
        )
        names = (status.getPath().getName() for status in statuses if status.isFile())
        return sorted(name for name in names if name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool) -> None:
        """Write UTF-8 text to a temporary file and rename it into place, so readers never see a partial write.

        If ``replace`` is false, the rename fails when the destination exists.
        """
        temp_path = self._hadoop.Path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(
            temp_path, self._path, options
        )


class ManagedFolder(SharedPath):
    """A randomly named folder created by the current run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)
        if self.exists():
            raise FileExistsError(self.location)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
