"""A manifest-based commit protocol that does not depend on folder renames.

Spark writes each change to its own hidden staging folder. The files that its tasks committed there are then
listed in one small manifest, ``_commits/version=<n>``, and creating that file is the commit. Readers open
only files listed in manifests, so a change is atomic no matter how the writer fails.

On file systems with atomic renames, committed files are then moved to a visible folder for readers that are
not manifest-aware. If the writer fails before the move, the next client to open the commit completes it.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from forecast_lake.formats import PARQUET, FileFormat
from forecast_lake.functions.searches import find_first_missing
from forecast_lake.session import settings
from forecast_lake.sinks.folders import Folder

_LOG = "_commits"
# A task that writes more partition values than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16
_READERS = 16


@dataclass
class UncommittedFiles:
    """The ``files`` staged under ``path``, not yet visible to readers."""

    path: str
    files: list[str]
    in_use: bool = False

    def paths(self) -> list[str]:
        """Return the input paths for a reader, or an empty list if there are no files."""
        return [self.path] if self.files else []


class PendingWrite:
    """A hidden staging folder for a single write."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._name = f"_writes/write=w{uuid.uuid4().hex}"
        self._drafts = {}
        self.path = folder.locate(self._name)

    def draft(self, subfolder: str | None = None) -> UncommittedFiles:
        """Return the staged files, optionally limited to one subfolder."""
        path = f"{self._name}/{subfolder}" if subfolder else self._name
        self._folder.make(path)
        return self._drafts.setdefault(
            path, UncommittedFiles(self._folder.locate(path), self._folder.files(path))
        )

    def tidy(self) -> None:
        """Delete staged files unless a manifest may reference them."""
        unused_paths = [
            path for path, staged in self._drafts.items() if not staged.in_use
        ]
        for path in (
            [self._name] if len(unused_paths) == len(self._drafts) else unused_paths
        ):
            self._folder.discard(path)


@contextmanager
def new_write(folder: Folder) -> Iterator[PendingWrite]:
    """Yield a :class:`PendingWrite` in ``folder`` and delete any uncommitted files on exit."""
    pending_write = PendingWrite(folder)
    try:
        yield pending_write
    except Exception:
        pending_write.tidy()
        raise
    pending_write.tidy()


@contextmanager
def write_apart(
    rows: DataFrame,
    folder: Folder,
    by: str,
    labels: Iterable[object],
    file_format: FileFormat = PARQUET,
) -> Iterator[list[UncommittedFiles]]:
    """Write ``rows`` in one pass, partitioned on column ``by``, and yield the staged files per value in ``labels``.

    Each partition can be committed to a different table without a rewrite. A task keeps one file open per
    partition value, so nothing is cached, sorted or shuffled.
    """
    labels = list(map(str, labels))
    max_writers = min(len(labels) + 1, _MAX_OPEN_FILES)
    with new_write(folder) as pending_write:
        with settings(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(max_writers),
        ):
            file_format.writer(rows).save(pending_write.path, partitionBy=by)
        if unexpected_labels := set(
            Folder(rows.sparkSession, pending_write.path).labels(by)
        ).difference(labels):
            raise ValueError(
                f"no table would take the rows whose {by} is {sorted(unexpected_labels)}"
            )
        yield [pending_write.draft(f"{by}={label}") for label in labels]


@dataclass(frozen=True)
class Commit:
    """A manifest: the ``files`` in a table ``folder``, an optional ``moved_from`` path, and metadata in ``notes``."""

    folder: str
    files: list[str]
    moved_from: str | None
    notes: dict

    @property
    def written(self) -> str:
        """The staging folder the files were originally written to."""
        return self.moved_from or self.folder

    @property
    def id(self) -> str:
        """The unique ID of the write that produced the files."""
        return re.search(r"_writes/write=(\w+)", self.written)[1]

    def names(self, subfolder: str | None = None) -> list[str]:
        """Return the relative paths to read for this commit, optionally limited to one subfolder."""
        prefix = f"{subfolder}/" if subfolder else ""
        files = [
            f"{self.folder}/{file}" for file in self.files if file.startswith(prefix)
        ]
        # Straggler tasks cannot write to a moved folder, and Spark lists a folder faster than it checks each file.
        return (
            [f"{self.folder}/{prefix}".rstrip("/")]
            if files and self.moved_from
            else files
        )


class CommitLog:
    """The log of versioned manifests in a table's ``folder``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @property
    def prefix(self) -> str:
        """The manifest path prefix. Append a version to get the full path."""
        return self.folder.locate(_manifest_path(""))

    def exists(self) -> bool:
        return self.folder.exists(_LOG)

    def has(self, version: int) -> bool:
        return self.folder.exists(_manifest_path(version))

    def end(self) -> int:
        """Return the next version of a log without gaps, using O(log n) existence checks and no listing."""
        return find_first_missing(self.has)

    def numbers(self) -> list[int]:
        """List all versions in ascending order, even if the log has gaps."""
        return self.folder.versions(_LOG) if self.exists() else []

    def notes(self, version: int) -> dict:
        """Return a commit's metadata without accessing its data files."""
        return self._read(version).notes

    def open(self, version: int) -> Commit:
        """Read a commit and complete any pending move of its files."""
        return self._settle(self._read(version))

    def open_all(self, versions: Iterable[int]) -> list[Commit]:
        """Open several commits, in parallel if there are many, since each needs a round trip to storage."""
        if len(versions := list(versions)) <= _READERS:
            return list(map(self.open, versions))
        with ThreadPoolExecutor(_READERS) as pool:
            return list(pool.map(self.open, versions))

    def put(
        self,
        version: int,
        staged: UncommittedFiles,
        target_path: str,
        metadata: Mapping,
    ) -> None:
        """Commit the ``staged`` files, or raise ``FileExistsError`` if the version already exists."""
        staging_path = posixpath.relpath(staged.path, self.folder.path)
        folder, moved_from = (
            (target_path, staging_path)
            if self.folder.renames_atomically
            else (staging_path, None)
        )
        commit = Commit(folder, staged.files, moved_from, dict(metadata))
        # Protect the files from cleanup: after any error other than a version conflict, the manifest may exist.
        staged.in_use = True
        try:
            self.folder.write_text(_manifest_path(version), json.dumps(asdict(commit)))
        except FileExistsError:
            # A retried upload can conflict with its own first attempt.
            if self._read(version).written != staging_path:
                staged.in_use = False
                raise
        self._settle(commit)
        staged.in_use = not moved_from

    def _read(self, version: int) -> Commit:
        return Commit(**json.loads(self.folder.read_text(_manifest_path(version))))

    def _settle(self, commit: Commit) -> Commit:
        if commit.moved_from and not self.folder.exists(commit.folder):
            try:
                self.folder.rename(commit.moved_from, commit.folder)
            except OSError:
                # A concurrent client may have already completed the move.
                if not self.folder.exists(commit.folder):
                    raise
        return commit


def _manifest_path(version: int | str) -> str:
    return f"{_LOG}/version={version}"
