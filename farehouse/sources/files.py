"""Directory listing and small metadata file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

from farehouse.errors import FarehouseError, WriteConflictError

# Names of the directories created by this application. Nothing outside them is ever deleted.
_OWN_FOLDERS: set[str] = set()


class FileSystem:
    """File operations for paths and URIs. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def location(self, path: str) -> str:
        """Like :meth:`uri`, but strip the ``file:`` scheme from local paths for compatibility with other tools."""
        return self.uri(path).removeprefix("file:")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size of a file, or the total size of a directory, in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if ``directory`` does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create the directory ``path`` and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with :meth:`publish_bytes`."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists.

        Only HDFS is guaranteed to reject a second concurrent writer. On local disks and object stores,
        a race between the existence check and the rename can leave a write conflict undetected.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._draft(path, content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise WriteConflictError(
                f"could not publish {path}; another writer may have been first"
            )

    def replace_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file without exposing partial writes to readers."""
        fs, hadoop_path = self._locate(path)
        rename_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(
            fs, self._draft(path, text.encode()), hadoop_path, rename_options
        )

    def new_folder(self, parent: str, label: str) -> str:
        """Return a unique directory path under ``parent``, registered so that :meth:`remove_own` can delete it."""
        name = f"{label}-{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(name)
        return posixpath.join(parent, name)

    def remove_own(self, path: str) -> bool:
        """Delete ``path`` and any parents left empty, only within this application's :meth:`new_folder` paths."""
        if _OWN_FOLDERS.isdisjoint(path.split("/")):
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        parent, name = posixpath.split(path)
        if name not in _OWN_FOLDERS and not self.names(parent):
            self.remove_own(parent)
        return True

    def _draft(self, path: str, content: bytes):
        fs, temp_path = self._locate(
            posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path


class ScratchFolder(FileSystem):
    """A uniquely named temporary directory under ``spark.checkpoint.dir``, accessible to all executors.

    It is deleted when the application exits, unless removed earlier.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark)
        self.path = posixpath.join(
            _get_checkpoint_dir(spark), f"farehouse-{label}-{uuid.uuid4().hex}"
        )
        self._system, self._location = self._locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a :class:`ScratchFolder` that lasts until the application exits and return its path."""
    return ScratchFolder(spark, label).path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise FarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farehouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
