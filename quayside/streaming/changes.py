"""Change streams: incremental reads of the rows added to a table since a consumer's last offset."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside import filesystem
from quayside.sinks.table import Table, Transform
from quayside.sinks.versions import VersionMode
from quayside.streaming.batches import BatchHandler, run_batches


class Consumer(Protocol):
    """A sink that commits a tag with each write: a versioned folder or a database table."""

    def tags(self) -> list[str]: ...

    def note(self, tag: str) -> None: ...


@dataclass(frozen=True)
class ChangeStream:
    """A stream of new rows from ``source``, with the row-wise transform ``view`` applied.

    The offset is stored as a tag on the ``consumer``'s own writes, so data and offset are committed
    atomically. Updates, deletes and compactions of the source emit no rows, but they do apply to
    pending rows: a purged row is never delivered. Streams that share a consumer must have distinct
    names.
    """

    source: Table
    consumer: Consumer
    view: Transform = lambda df: df
    name: str = "changes"

    def create(self, initial_rows: bool) -> None:
        """Set the starting offset, including existing source rows if ``initial_rows`` is true.

        An existing offset is left unchanged. If this is never called, existing rows are included.
        """
        if not self._positions():
            self.consumer.note(self._tag(0 if initial_rows else self.source.latest()))

    def pending(self) -> DataFrame:
        """Return the pending rows without advancing the offset."""
        return self.view(
            self.source.added_between(self._position(), self.source.latest())
        )

    def consume(self, handler: BatchHandler) -> bool:
        """Call ``handler(df, tag)`` if there are pending rows, and return whether there were any.

        The offset advances when the consumer commits the tagged write. If ``handler`` writes to
        another sink, the offset advances after it returns, and a failure in between redelivers
        the rows (at-least-once delivery).
        """
        offset = self._position()
        pending = [
            version for version in self.source.versions() if version.number > offset
        ]
        if not any(
            v.mode in (VersionMode.APPEND, VersionMode.REPLACE) for v in pending
        ):
            return False
        tag = self._tag(pending[-1].number)
        changes_df = self.view(self.source.added_between(offset, pending[-1].number))
        has_rows = not changes_df.isEmpty()
        if has_rows:
            handler(changes_df, tag)
        if tag not in self.consumer.tags():
            self.consumer.note(tag)
        return has_rows

    def follow(
        self, handler: BatchHandler, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Consume pending rows whenever the source commits a write; see :func:`run_batches`."""
        spark = self.source.spark
        markers = self.source.markers
        filesystem.make_directory(spark, markers)
        commits = spark.readStream.text(
            filesystem.literal_path(markers), recursiveFileLookup=True
        )
        return run_batches(
            commits, lambda *_: self.consume(handler), checkpoint, interval
        )

    def _position(self) -> int:
        return max(self._positions(), default=0)

    def _positions(self) -> list[int]:
        tags = (tag.rpartition("-") for tag in self.consumer.tags())
        return [int(offset) for name, _, offset in tags if name == self.name]

    def _tag(self, offset: int) -> str:
        return f"{self.name}-{offset}"
