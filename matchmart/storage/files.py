"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import cache, cached_property
from typing import ClassVar

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path())

    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path()).toString()

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.holds("."):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path())
        return sorted(status.getPath().getName() for status in statuses)

    def modified(self) -> float:
        """Return the modification time of this path as a Unix timestamp in seconds."""
        return (
            self._file_system.getFileStatus(self._hadoop_path()).getModificationTime()
            / 1000
        )

    def size(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path()).getLength()

    def file_sizes(self) -> dict[str, int]:
        """List files recursively and return their sizes in bytes, keyed by relative path."""
        sizes = {}
        for status in self._file_system.listStatus(self._hadoop_path()):
            name = status.getPath().getName()
            if status.isDirectory():
                sizes.update(
                    {
                        f"{name}/{subpath}": size
                        for subpath, size in (self / name).file_sizes().items()
                    }
                )
            else:
                sizes[name] = status.getLen()
        return sizes

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._hadoop_path(name))) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def write_new(self, name: str, text: str) -> None:
        """Atomically create a file containing `text`. Fails if the file already exists."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._publish(self._draft(text), name, if_present="NONE")

    def _draft(self, text: str) -> JavaObject:
        """Write `text` to a hidden temporary file and return its path."""
        temp_path = self._hadoop_path(f".draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path)) as stream:
            stream.write(text.encode())
        return temp_path

    def _publish(self, source_path: JavaObject, name: str, if_present: str) -> None:
        """Atomically rename a fully written file to `name` in this directory."""
        rename_enum = "org.apache.hadoop.fs.Options$Rename"
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(
            source_path,
            self._hadoop_path(name),
            self._array(rename_enum, [self._java(rename_enum).valueOf(if_present)]),
        )

    def _array(self, class_name: str, elements: Sequence[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self._java(class_name), len(elements)
        )
        array[:] = elements
        return array

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_path(self, name: str = ".") -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(
            self.path if name == "." else f"{self.path}/{name}"
        )

    def _java(self, class_name: str) -> JavaClass:
        return _java_class(self.spark._jvm, class_name)


class OwnFolder(Folder):
    """A uniquely named directory owned by the current run. Only these directories can be deleted."""

    _made: ClassVar[dict[str, "OwnFolder"]] = {}

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._made[self.path] = self

    @classmethod
    def at(cls, path: str) -> "OwnFolder | None":
        """Return the directory at `path` if the current run created it, otherwise None."""
        return cls._made.get(path)

    def move_out(self, file_name: str, target: Folder, name: str) -> None:
        """Move a file to `target` as `name`, atomically replacing any existing file."""
        target._publish(self._hadoop_path(file_name), name, if_present="OVERWRITE")

    def remove(self, file_name: str | None = None) -> None:
        """Delete the directory, or only `file_name` if given."""
        self._file_system.delete(self._hadoop_path(file_name or "."), file_name is None)
        if file_name is None:
            self._file_system.cancelDeleteOnExit(self._hadoop_path())
            self._made.pop(self.path, None)

    def remove_at_exit(self) -> None:
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path())
