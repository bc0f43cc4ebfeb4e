"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import sha2, when

# Matching strings are used as folder names as is. Others use their SHA-256, which is too long to collide with them.
SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,62}"


def encode_folder_name(value: Column) -> Column:
    """Encode a string as a unique folder name that is safe on every file system."""
    return when(value.rlike(rf"\A{SAFE_NAME_PATTERN}\z"), value).otherwise(
        sha2(value, 256)
    )


@dataclass(frozen=True)
class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials and configuration."""

    spark: SparkSession
    path: str

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._entry().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._entry())

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a folder."""
        return self._files.isFile(self._entry())

    def create(self) -> None:
        self._files.mkdirs(self._entry())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write a new JSON file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
