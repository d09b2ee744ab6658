"""Point-in-time snapshots and row history from a table's change data capture (CDC) log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.windows import top_n_per_key, with_lead


@dataclass(frozen=True)
class ChangeLog:
    """The column layout of a CDC log in which every change carries the row's full after-image.

    Changes are ordered by ``time`` and then by ``sequence``. They may be duplicated and arrive out
    of order. Every operation other than ``delete`` is treated as an upsert.
    """

    key: str
    attributes: Sequence[str]
    time: str = "changed_at"
    sequence: str = "change_id"
    operation: str = "op"

    @property
    def order(self) -> tuple[str, str]:
        return self.time, self.sequence

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        return top_n_per_key(changes, [self.key], self.order)

    def live_rows(self, last_changes: DataFrame) -> DataFrame:
        """Build a snapshot from each key's latest change, dropping deleted keys."""
        return last_changes.where(self._sets_row()).select(self.key, *self.attributes)

    def current(self, changes: DataFrame) -> DataFrame:
        return self.live_rows(self.last_changes(changes))

    def as_of(
        self, changes: DataFrame, timestamp: datetime, offset_seconds: float = 0
    ) -> DataFrame:
        """Return the snapshot as of ``timestamp`` plus ``offset_seconds``, inclusive."""
        cutoff = timestamp_ntz_literal(timestamp + timedelta(seconds=offset_seconds))
        return self.current(changes.where(col(self.time) <= cutoff))

    def before(self, changes: DataFrame, timestamp: datetime) -> DataFrame:
        """Return the snapshot built from changes strictly before ``timestamp``."""
        return self.current(
            changes.where(col(self.time) < timestamp_ntz_literal(timestamp))
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Build SCD Type 2 history, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
        deduplicated = top_n_per_key(changes, [self.key, self.time], [self.sequence])
        intervals = with_lead(
            deduplicated, [self.key], self.time, {"valid_to": self.time}
        )
        valid_from = col(self.time).alias("valid_from")
        return intervals.where(self._sets_row()).select(
            self.key, valid_from, "valid_to", *self.attributes
        )

    def differences_since(self, changes: DataFrame, timestamp: datetime) -> DataFrame:
        """Diff the current snapshot against the one at ``timestamp`` in a single aggregation.

        ``change`` is added, removed or changed; ``changed_columns`` lists the attributes that
        differ in a changed row; ``old`` and ``new`` hold the rows, or null where there is none.
        """
        sort_key = struct(*self.order)
        after_image = when(self._sets_row(), struct(*self.attributes))
        states = changes.groupBy(self.key).agg(
            max_by(
                after_image,
                when(col(self.time) <= timestamp_ntz_literal(timestamp), sort_key),
            ).alias("old"),
            max_by(after_image, sort_key).alias("new"),
        )
        old, new = col("old"), col("new")
        change_type = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
        )
        changed_columns = [
            when(~old[name].eqNullSafe(new[name]), name) for name in self.attributes
        ]
        return states.where(~old.eqNullSafe(new)).select(
            self.key,
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old,
            new,
        )

    def _sets_row(self) -> Column:
        return ~col(self.operation).eqNullSafe("delete")


def valid_at(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Read the snapshot at ``timestamp`` from stored :meth:`ChangeLog.versions`, with no shuffle."""
    as_of = timestamp_ntz_literal(timestamp)
    valid_to = col("valid_to")
    is_valid = (col("valid_from") <= as_of) & (valid_to.isNull() | (as_of < valid_to))
    return versions.where(is_valid).drop("valid_from", "valid_to")
