"""Path operations on the cluster's shared storage, using the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def modified(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding hidden entries that Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        folder, _, name = self._text.rpartition("/")
        temp_path = SharedPath(self._spark, f"{folder}/_{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def copy_to(self, target: SharedPath) -> None:
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            False,
            self._fs.getConf(),
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def new_session_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the Spark JVM exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path, True)

    def parquet_columns(self) -> list[str]:
        """Read a Parquet file or folder's column names from one footer, without a Spark job."""
        if self.is_folder():
            for name in self.children():
                if columns := (self / name).parquet_columns():
                    return columns + ([name.partition("=")[0]] if "=" in name else [])
            return []
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(self._fs.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
        )
        return [
            schema.getFieldName(position) for position in range(schema.getFieldCount())
        ]
