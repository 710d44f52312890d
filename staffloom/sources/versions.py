"""Commit writes to numbered version folders, so that files visible to readers never change."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from staffloom.sources import filesystem

_SUCCESS_MARKER = "_SUCCESS"
_NOTE_FILE = "_note.txt"
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{9})-(?P<kind>[a-z]+)(?P<since>\d+)?(?:-(?P<tag>.+))?"
)


class Version(NamedTuple):
    """A committed write, with its path, kind and optional writer-supplied tag.

    It covers versions ``since`` through ``number``; the two are equal unless it compacts
    earlier deltas.
    """

    number: int
    path: str
    kind: str
    tag: str | None
    since: int


class VersionedFolder:
    """A folder with one subfolder per write, named ``<number>-<kind>[<since>][-<tag>]``.

    A version is committed once Spark writes its success marker, so readers never see a failed
    write. Versions are never deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for match in reversed(self._names()):
            if self._is_finished(match):
                path = f"{self._folder}/{match.string}"
                number = int(match["number"])
                yield Version(
                    number,
                    path,
                    match["kind"],
                    match["tag"],
                    int(match["since"] or number),
                )

    def publish(
        self, writer: DataFrameWriter, kind: str, tag: str | None = None
    ) -> None:
        """Commit ``writer``'s output as the next version."""
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer_with_marker.save(self._next_path(kind, tag))

    def mark(self, kind: str, note: str | None = None) -> None:
        """Commit a metadata-only version with an optional short ``note``."""
        path = self._next_path(kind, None)
        if note is not None:
            filesystem.write_bytes(self._spark, f"{path}/{_NOTE_FILE}", note.encode())
        filesystem.touch(self._spark, f"{path}/{_SUCCESS_MARKER}")

    def latest_note(self) -> str | None:
        """Return the latest version's note, or None if there are no versions."""
        for version in self.newest_first():
            return filesystem.read_bytes(
                self._spark, f"{version.path}/{_NOTE_FILE}"
            ).decode()
        return None

    def _names(self) -> list[re.Match]:
        names = filesystem.list_names(self._spark, self._folder)
        return [match for match in map(_VERSION_NAME_PATTERN.fullmatch, names) if match]

    def _is_finished(self, match: re.Match) -> bool:
        return filesystem.exists(
            self._spark, f"{self._folder}/{match.string}/{_SUCCESS_MARKER}"
        )

    def _next_path(self, kind: str, tag: str | None) -> str:
        number = max((int(match["number"]) for match in self._names()), default=0) + 1
        return f"{self._folder}/{number:09d}-{kind}" + (f"-{tag}" if tag else "")
