"""Directory listing and small text file I/O on any file system configured for Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `df`, including empty files."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    # The JVM already holds the file listing, so avoid copying it to Python.
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


class Folder:
    """A folder accessed through Spark's Hadoop configuration. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._new_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(jvm, "org.apache.commons.io.IOUtils")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._new_path(self.path).getFileSystem(hadoop_conf)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in this folder or `subfolder`; empty if it does not exist."""
        entries = (
            self._system.listStatus(self._at(subfolder)) if self.has(subfolder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._at(name))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the target exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Rename a file or subfolder, or move it `into` another folder. Fails if the target exists."""
        into = into or self
        target = into._at(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise FileExistsError(
                f"cannot create {into.path}/{new_name}: is another job writing?"
            )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
