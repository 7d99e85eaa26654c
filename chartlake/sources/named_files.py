"""A Spark sink that writes files with custom names and publishes them only if the whole write succeeds.

Tasks write to a hidden, per-write staging folder, and the commit moves its contents into place. New folders
are moved whole, so a typical commit costs one rename per folder regardless of the number of files.
This module has no intra-package imports, so it can be shipped with tasks without being installed on executors.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# File systems that support directory renames. Object stores have no real directories.
_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")

_MAX_CONCURRENT_MOVES = 64
_MAX_CLEANUP_ATTEMPTS = 5


class NamedFiles(DataSource):
    """Appends rows of `folder`, `name` and `content` as files under the URI in the `path` option.

    Existing files are not overwritten, so rows with the same folder and name must have the same content.
    """

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: StructType, overwrite: bool) -> "StagedWriter":
        if overwrite:
            raise ValueError("Files can only be appended.")
        return StagedWriter(self.options["path"])


@dataclass
class StagedFolders(WriterCommitMessage):
    """Commit message listing the folders in which a task staged files."""

    folders: set[str]


class StagedWriter(DataSourceArrowWriter):
    def __init__(self, root_uri: str):
        self._system, self._root = FileSystem.from_uri(root_uri)
        self._stage = f"{self._root}/_staging-{uuid.uuid4().hex}"
        # Tasks require this folder but never create it, so a task still running after an abort cannot stage more files.
        self._drafts = f"{self._stage}/_drafts"
        self._system.create_dir(self._drafts)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFolders:
        """Write each file to a temporary path and rename it once complete, so task retries and failures are safe."""
        folders = set()
        for batch in iterator:
            for folder, name, content in zip(
                batch["folder"].to_pylist(), batch["name"].to_pylist(), batch["content"]
            ):
                if self._exists(f"{self._root}/{folder}/{name}"):
                    continue
                temp_path = f"{self._drafts}/{uuid.uuid4().hex}"
                with self._system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if folder not in folders:
                    self._system.create_dir(f"{self._stage}/{folder}")
                    folders.add(folder)
                self._system.move(temp_path, f"{self._stage}/{folder}/{name}")
        return StagedFolders(folders)

    def commit(self, messages: Sequence[StagedFolders]) -> None:
        """Move the staged files into place. If a move fails, roll back the completed moves."""
        folders = sorted({folder for message in messages for folder in message.folders})
        published_paths = []

        def publish(path: str) -> None:
            self._system.move(f"{self._stage}/{path}", f"{self._root}/{path}")
            published_paths.append(path)

        try:
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                list(pool.map(publish, list(self._paths_to_move(folders))))
        except OSError:
            for path in published_paths:
                self._system.move(f"{self._root}/{path}", f"{self._stage}/{path}")
            raise
        self._clean_up()

    def abort(self, messages: Sequence[StagedFolders | None]) -> None:
        self._clean_up()

    def _paths_to_move(self, folders: Iterable[str]) -> Iterator[str]:
        for folder in folders:
            target_path = f"{self._root}/{folder}"
            if (
                self._system.type_name in _HIERARCHICAL_FILESYSTEMS
                and not self._exists(target_path)
            ):
                self._system.create_dir(target_path.rpartition("/")[0])
                yield folder
            else:
                self._system.create_dir(target_path)
                staged_files = self._system.get_file_info(
                    FileSelector(f"{self._stage}/{folder}")
                )
                yield from (f"{folder}/{file.base_name}" for file in staged_files)

    def _clean_up(self) -> None:
        """Delete this write's staging folder, retrying because tasks that are still shutting down may interfere."""
        for folder in (self._drafts, self._stage) * _MAX_CLEANUP_ATTEMPTS:
            if self._exists(folder):
                with suppress(OSError):
                    self._system.delete_dir(folder)

    def _exists(self, path: str) -> bool:
        return self._system.get_file_info(path).type != FileType.NotFound
