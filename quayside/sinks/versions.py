"""Atomic, versioned output on a plain file system or object store.

Each write goes to its own directory and is committed by creating an empty marker file::

    events/000001-5f3a9c1e/part-...
    events/versions/000001.append.5f3a9c1e.<tag>

An interrupted job therefore never exposes partial output. Nothing is renamed or deleted, so
earlier versions stay readable. Each output supports only one writer at a time.

After the first few hundred versions, markers are grouped into fixed-size pages: subdirectories
such as ``versions/000501-77d02b4a/``. Full pages are immutable, so each process lists them once.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from enum import StrEnum
from functools import lru_cache
from operator import attrgetter
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from quayside import filesystem

_PAGE_VERSIONS = 500

_listing_cache: ContextVar[dict[str, list["Version"]] | None] = ContextVar(
    "listings", default=None
)


class VersionMode(StrEnum):
    """How a version relates to previous versions."""

    APPEND = "append"  # adds new rows
    REPLACE = "replace"  # overwrites all existing rows
    REWRITE = "rewrite"  # rewrites existing rows for an update, delete or compaction
    PATCH = "patch"  # rewrites only the versions it lists
    NOTE = "note"  # records a tag without writing any rows


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. ``tag`` is an idempotency key that lets retries skip completed work."""

    number: int
    mode: VersionMode
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.attempt}"


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache version listings within the block. Only commit conflict checks bypass the cache."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.markers = f"{path}/versions"

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        cache = _listing_cache.get()
        if cache is None:
            return self._listed()
        if self.path not in cache:
            cache[self.path] = self._listed()
        return cache[self.path]

    def tags(self) -> list[str]:
        return [version.tag for version in self.versions()]

    def latest(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        return max((version.number for version in self.versions()), default=0)

    def exists(self) -> bool:
        return bool(self.live_versions())

    def has(self, tag: str) -> bool:
        """Return whether a version with ``tag`` has been committed. An empty tag never matches."""
        return bool(tag) and tag in self.tags()

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the versions that make up the current snapshot, or the snapshot at ``as_of``."""
        live: list[Version] = []
        for version in self.versions():
            if as_of is not None and version.number > as_of:
                break
            if version.mode is VersionMode.APPEND:
                live.append(version)
            elif version.mode is VersionMode.PATCH:
                patch_manifest = filesystem.read_text(
                    self.spark, f"{self.folder(version)}/_patched"
                )
                patched = set(map(int, patch_manifest.split()))
                live = [*(v for v in live if v.number not in patched), version]
            elif version.mode is not VersionMode.NOTE:
                live = [version]
        return live

    def folder(self, version: Version) -> str:
        return f"{self.path}/{version.name}"

    def current_folder(self) -> str:
        """Return the latest write's directory, which holds all data for replace-only outputs."""
        return self.folder(self.live_versions()[-1])

    def superseded_folders(self) -> list[str]:
        """Return the directories needed only for time travel, for use by a retention policy."""
        live = set(self.live_versions())
        superseded = (
            v
            for v in self.versions()
            if v not in live and v.mode is not VersionMode.NOTE
        )
        return [self.folder(version) for version in superseded]

    @contextmanager
    def writing(
        self,
        mode: VersionMode = VersionMode.REPLACE,
        tag: str = "",
        patched: Sequence[Version] = (),
    ) -> Iterator[str]:
        """Yield a new directory path and commit it as the next version if the block succeeds."""
        versions = self.versions()
        next_number = versions[-1].number + 1 if versions else 1
        version = Version(next_number, mode, uuid.uuid4().hex[:8], tag)
        yield self.folder(version)
        if mode is VersionMode.PATCH:
            patch_manifest = " ".join(str(v.number) for v in patched)
            filesystem.write_text(
                self.spark, f"{self.folder(version)}/_patched", patch_manifest
            )
        if any(other.number >= version.number for other in self._listed()):
            raise RuntimeError(f"Another job wrote to {self.path} in the meantime")
        filesystem.create_marker(self.spark, self._marker(version, versions))
        versions.append(version)
        self._committed()

    def note(self, tag: str) -> None:
        """Record ``tag`` without changing the data."""
        with self.writing(VersionMode.NOTE, tag):
            pass

    def _committed(self) -> None:
        """Hook called after every commit."""

    def _listed(self) -> list[Version]:
        names = filesystem.child_names(self.spark, self.markers)
        versions = [_parse_version_marker(name) for name in names if "." in name]
        page_starts = {
            name: int(name.partition("-")[0]) for name in names if "." not in name
        }
        last_page_start = max(page_starts.values(), default=0)
        for name, page_start in page_starts.items():
            read_page = (
                _read_version_page
                if page_start == last_page_start
                else _read_version_page_cached
            )
            versions += read_page(self.spark, f"{self.markers}/{name}")
        return sorted(versions, key=attrgetter("number"))

    def _marker(self, version: Version, prior_versions: Sequence[Version]) -> str:
        """Return the marker path. Pages are named after their first version to avoid name reuse."""
        page_offset = len(prior_versions) - len(prior_versions) % _PAGE_VERSIONS
        first_version = (
            prior_versions[page_offset]
            if page_offset < len(prior_versions)
            else version
        )
        page_path = (
            f"{self.markers}/{first_version.name}" if page_offset else self.markers
        )
        tag = quote(version.tag, safe="")
        return (
            f"{page_path}/{version.number:06d}.{version.mode}.{version.attempt}.{tag}"
        )


def _parse_version_marker(marker: str) -> Version:
    number, mode, attempt, tag = marker.split(".", 3)
    return Version(int(number), VersionMode(mode), attempt, unquote(tag))


def _read_version_page(spark: SparkSession, folder: str) -> tuple[Version, ...]:
    return tuple(map(_parse_version_marker, filesystem.child_names(spark, folder)))


_read_version_page_cached = lru_cache(maxsize=4096)(_read_version_page)
