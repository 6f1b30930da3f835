"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files that yield no rows. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._child(name))

    def qualified_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._child("")).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._child("")).toUri().getPath()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``ano=*/uf=*``."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        )

    def hidden_entries(self) -> tuple[list[str], dict[str, int]]:
        """Recursively list the directories and files (URI to size) that Spark skips due to a ``_`` or ``.`` prefix."""
        directories, file_sizes, glob_prefix = [], {}, ""
        while len(self._glob(f"{glob_prefix}*")):
            for status in self._glob(f"{glob_prefix}[._]*"):
                if status.isDirectory():
                    directories.append(status.getPath().toString())
                else:
                    file_sizes[status.getPath().toUri().toString()] = status.getLen()
            glob_prefix += "*/"
        return directories, file_sizes

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self.create(name, b"")

    def create(self, name: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file."""
        with closing(self._files.create(self._child(name), overwrite)) as stream:
            stream.write(content)

    def content(self, name: str) -> bytes:
        """Read a small file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class WorkFolder(Folder):
    """A uniquely named directory for a run's intermediate files. This is the only ``Folder`` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def rename(self, name: str, new_name: str) -> None:
        """Move a file within the directory."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove_file(self, name: str) -> None:
        """Delete a single file."""
        self._files.delete(self._child(name), False)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._child(""), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._child(""))
