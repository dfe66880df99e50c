"""Change data capture (CDC): snapshot diffs and queries over a snapshot plus its change feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.values import utc_day
from staycast.operators.keys import get_latest_per_key
from staycast.operators.timeline import (
    with_window_measures,
    previous_non_null,
    next_value,
    running_count,
)

COMMIT_ORDER = ("committed_at", "change_id")

# Change types that modify the table. Others, such as update_preimage, are informational only.
_EFFECTIVE_TYPES = ("insert", "update_postimage", "delete")


def classify_change(old: Column, new: Column) -> Column:
    """Return 'insert', 'update', 'delete' or null if unchanged. A null struct means a missing key."""
    return (
        F.when(old.isNull() & new.isNotNull(), "insert")
        .when(old.isNotNull() & new.isNull(), "delete")
        .when(old != new, "update")
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between snapshots, with `change_type` and `old`/`new` structs."""
    value_struct = F.struct(*[name for name in new_df.columns if name not in keys])
    return (
        old_df.select(*keys, value_struct.alias("old"))
        .join(new_df.select(*keys, value_struct.alias("new")), list(keys), "full")
        .withColumn("change_type", classify_change(F.col("old"), F.col("new")))
        .filter(F.col("change_type").isNotNull())
    )


def filter_effective_changes(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(_is_effective())


def _is_effective() -> Column:
    return F.col("change_type").isin(*_EFFECTIVE_TYPES)


def _is_not_delete() -> Column:
    return F.col("change_type") != "delete"


@dataclass(frozen=True)
class ChangeLog:
    """A base snapshot of a keyed table and the feed of subsequent changes.

    The feed has the snapshot's columns, `change_type` and the `COMMIT_ORDER` columns. It may
    contain duplicates, arrive out of order and have any number of changes per key.
    """

    snapshot: DataFrame
    feed: DataFrame
    key: str

    @property
    def values(self) -> list[str]:
        return [name for name in self.snapshot.columns if name != self.key]

    def as_of(self, timestamp: Column) -> DataFrame:
        """Return the table state after all changes committed at or before `timestamp`."""
        changes_df = filter_effective_changes(self.feed).filter(
            F.col("committed_at") <= timestamp
        )
        latest_df = get_latest_per_key(
            self._events(changes_df), [self.key], *COMMIT_ORDER
        )
        return latest_df.filter(_is_not_delete()).select(self.key, *self.values)

    def history(self) -> DataFrame:
        """Return SCD Type 2 history: each key's versions, numbered from 1, with validity intervals."""
        versions_df = with_window_measures(
            self._events(filter_effective_changes(self.feed)),
            self.key,
            COMMIT_ORDER,
            drop_copies=True,
            version_no=running_count(_is_not_delete()),
            valid_to=next_value(F.col("committed_at")),
        )
        valid_from = F.col("committed_at").alias("valid_from")
        return versions_df.filter(_is_not_delete()).select(
            self.key, "version_no", *self.values, valid_from, "valid_to"
        )

    def daily_net_changes(self) -> DataFrame:
        """Return the net change per key and UTC day, omitting days with no net change."""
        end_of_day_df = (
            self._events(filter_effective_changes(self.feed))
            .groupBy(self.key, utc_day(F.col("committed_at")).alias("commit_day"))
            .agg(F.max_by(self._state(), F.struct(*COMMIT_ORDER)).alias("state"))
        )
        # Hot keys cannot skew this window: each key has at most one row per day here.
        previous_state = F.lag("state").over(
            Window.partitionBy(self.key).orderBy("commit_day")
        )
        change_type = classify_change(previous_state, F.col("state")).alias(
            "change_type"
        )
        return end_of_day_df.select(
            "commit_day", self.key, change_type, "state.*"
        ).filter(F.col("commit_day").isNotNull() & F.col("change_type").isNotNull())

    def contradictions(self) -> DataFrame:
        """Return changes that conflict with the key's previous state, with the reason in `problem`."""
        events_df = with_window_measures(
            self._events(self.feed),
            self.key,
            COMMIT_ORDER,
            drop_copies=True,
            before=previous_non_null(
                F.when(_is_effective(), F.struct(self._state().alias("state")))
            ),
        )
        previous_state = F.col("before.state")
        has_preimage = F.col("change_type").isin("update_preimage", "delete")
        problem = (
            F.when(
                (F.col("change_type") == "insert") & previous_state.isNotNull(),
                "key_exists",
            )
            .when(has_preimage & previous_state.isNull(), "key_absent")
            .when(
                has_preimage & (previous_state != F.struct(*self.values)),
                "stale_values",
            )
        )
        return (
            events_df.withColumn("problem", problem)
            .filter(problem.isNotNull())
            .drop("before")
        )

    def look_up(
        self, probes_df: DataFrame, timestamp_col: str, probe_id_cols: Sequence[str]
    ) -> DataFrame:
        """Run a point-in-time lookup of each probe row's key as of its `timestamp_col`.

        Returns `probe_id_cols` (which must be unique), the key, `found`, the values and the key's
        latest `change_id` at that time. Probes are unioned and sorted with the changes instead of
        joined, so the cost of a hot key scales with probes + changes, not probes * changes.
        """
        probe_events_df = probes_df.select(
            *probe_id_cols, self.key, F.col(timestamp_col).alias("committed_at")
        )
        combined_df = (
            self._events(filter_effective_changes(self.feed))
            .withColumn("_is_probe", F.lit(False))
            .unionByName(
                probe_events_df.withColumn("_is_probe", F.lit(True)),
                allowMissingColumns=True,
            )
        )
        change = F.when(
            ~F.col("_is_probe"), F.struct(self._state().alias("state"), "change_id")
        )
        order_by = ["committed_at", "_is_probe", "change_id", *probe_id_cols]
        filled_df = with_window_measures(
            combined_df,
            self.key,
            order_by,
            drop_copies=True,
            seen=previous_non_null(change),
        )
        found = F.col("seen.state").isNotNull().alias("found")
        return filled_df.filter("_is_probe").select(
            *probe_id_cols, self.key, found, "seen.state.*", "seen.change_id"
        )

    def _events(self, feed_df: DataFrame) -> DataFrame:
        """Union the feed with the snapshot, treating snapshot rows as inserts before all changes."""
        return feed_df.select(
            self.key, *self.values, "change_type", *COMMIT_ORDER
        ).unionByName(
            self.snapshot.withColumn("change_type", F.lit("insert")),
            allowMissingColumns=True,
        )

    def _state(self) -> Column:
        """Return a struct of the values after an effective change, or null for a delete."""
        return F.when(_is_not_delete(), F.struct(*self.values))
