"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ATOMIC_RENAMES_SETTING = "spark.forecast_lake.atomic_renames"
# URI schemes of file systems with atomic folder renames. Object stores copy a folder file by file.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "webhdfs")


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path, since the SQL catalog would resolve a relative one against its own folder.
        self.path = self._fs.makeQualified(self._hadoop_path(path)).toString()
        self.mounted_at = (
            Path(self.path.removeprefix("file:"))
            if self.path.startswith("file:")
            else None
        )
        self._settings = spark.conf

    @property
    def renames_atomically(self) -> bool:
        """Whether renames are atomic. Set ``spark.forecast_lake.atomic_renames`` to override the scheme's default."""
        return (
            self._settings.get(
                ATOMIC_RENAMES_SETTING,
                str(self.path.split(":")[0] in _ATOMIC_RENAME_SCHEMES),
            ).lower()
            == "true"
        )

    def locate(self, rel_path: str) -> str:
        return f"{self.path}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        return self._fs.exists(self._resolve(rel_path))

    def is_present(self) -> bool:
        """Return whether the path exists and is a folder. HDFS raises on any lookup of a path nested under a file."""
        return self._fs.isDirectory(self._hadoop_path(self.path))

    def labels(self, key: str, subfolder: str = ".") -> list[str]:
        """List the partition values of the ``key=value`` subfolders."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(subfolder))
        )
        return [
            name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
        ]

    def versions(self, subfolder: str = ".") -> list[int]:
        """List the version numbers of the ``version=<n>`` entries in ascending order."""
        return sorted(map(int, self.labels("version", subfolder)))

    def files(self, subfolder: str) -> list[str]:
        """List the data files that Spark would read under ``subfolder``, relative to it."""
        data_files = []
        for status in self._fs.listStatus(self._resolve(subfolder)):
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                data_files += (
                    [f"{name}/{file}" for file in self.files(f"{subfolder}/{name}")]
                    if "=" in name
                    else [name]
                )
        return data_files

    def make(self, rel_path: str) -> None:
        self._fs.mkdirs(self._resolve(rel_path))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subfolder, failing if the destination exists."""
        with self._claiming(dst):
            if not self._fs.rename(self._resolve(src), self._resolve(dst)):
                raise (FileExistsError if self.exists(dst) else OSError)(
                    f"could not publish {self.locate(dst)}"
                )
        # If a concurrent writer created the destination after the check, Hadoop moved the source inside it.
        nested_path = f"{dst}/{src.rpartition('/')[2]}"
        if self._fs.isDirectory(self._resolve(dst)) and self.exists(nested_path):
            self._fs.rename(self._resolve(nested_path), self._resolve(src))
            raise FileExistsError(f"another writer published {self.locate(dst)} first")

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str | bytes) -> None:
        """Atomically create a small file, or raise ``FileExistsError`` if it already exists."""
        content = text.encode() if isinstance(text, str) else text
        if not self.renames_atomically:
            # On object stores, an object becomes visible only once its upload completes.
            return self._create(rel_path, content)
        with self.temporary("_drafts/file") as temp_path:
            self._create(temp_path, content)
            self.make(posixpath.dirname(rel_path))
            if not self._link(temp_path, rel_path):
                self.rename(temp_path, rel_path)

    def size(self, rel_path: str) -> int:
        return self._fs.getFileStatus(self._resolve(rel_path)).getLen()

    def concatenate(self, part_paths: Iterable[str], dst: str) -> None:
        """Concatenate files by streaming them, in order, into a new file."""
        with self._claiming(dst):
            output_stream = self._fs.create(self._resolve(dst), False)
            for part_path in part_paths:
                with closing(self._fs.open(self._resolve(part_path))) as input_stream:
                    input_stream.transferTo(output_stream)
            output_stream.close()

    def discard(self, rel_path: str) -> None:
        """Recursively delete a subfolder. Only use this on a uniquely named path that the caller just created."""
        self._fs.delete(self._resolve(rel_path), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging path that Spark's readers ignore, and delete it on error."""
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        try:
            yield staging_path
        except Exception:
            self.discard(staging_path)
            raise

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it on exit."""
        temp_path = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self.discard(temp_path)

    def _create(self, rel_path: str, content: bytes) -> None:
        """Create a file. On error the stream is left open, since closing it would publish a partial object."""
        if self.mounted_at:
            (self.mounted_at / rel_path).parent.mkdir(parents=True, exist_ok=True)
            with open(self.mounted_at / rel_path, "xb") as file:
                file.write(content)
            return
        with self._claiming(rel_path):
            stream = self._fs.create(self._resolve(rel_path), False)
            stream.write(content)
            stream.close()

    def _link(self, src: str, dst: str) -> bool:
        """Try to create a hard link. Unlike a POSIX rename, this never overwrites a concurrent writer's file."""
        if self.mounted_at:
            with suppress(OSError):
                (self.mounted_at / dst).hardlink_to(self.mounted_at / src)
                return True
        return False

    @contextmanager
    def _claiming(self, rel_path: str) -> Iterator[None]:
        """Raise ``FileExistsError`` if ``rel_path`` exists on entry or another writer creates it during the block."""
        if self.exists(rel_path):
            raise FileExistsError(f"{self.locate(rel_path)} exists")
        try:
            yield
        except Py4JJavaError as exc:
            if (
                exc.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(f"{self.locate(rel_path)} exists") from exc
            raise OSError(f"could not write {self.locate(rel_path)}") from exc

    def _resolve(self, rel_path: str):
        return self._hadoop_path(self.locate(rel_path))
