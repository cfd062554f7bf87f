"""Live counts that depend on an entity's event history and are revised by late events.

Each batch appends to a fact table stored alongside the counts. A batch looks up only the facts for
its own entities, so no others are grouped or sorted. Counts are written before facts, so a retried
batch either finds the facts unchanged or is a no-op.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybeat.functions.times import day_of, floor_to_hour
from daybeat.operators.events import (
    is_like,
    is_view,
    post_events,
    union_app_events,
    with_first_date,
)
from daybeat.operators.joins import filter_by_batch_keys
from daybeat.operators.posts import post_type
from daybeat.operators.slices import apply_by_key_bucket, count_rows_per_bucket
from daybeat.sinks.layers import LayeredTable
from daybeat.sinks.partitions import PartitionTracker
from daybeat.sources.schemas import FEED, MESSAGES
from daybeat.streaming.live import LiveCounts
from daybeat.workspace import materialize, new_temp_path


def build_signed_changelog(
    stored_facts: DataFrame, batch_facts: DataFrame
) -> DataFrame:
    """Return the facts before the batch with ``sign`` -1 and after it with ``sign`` +1.

    Weighting each version by its sign gives the delta to apply to a stored count.
    """
    signed_facts = stored_facts.select(
        *batch_facts.columns, F.explode(F.lit([-1, 1])).alias("sign")
    )
    return signed_facts.unionByName(batch_facts.withColumn("sign", F.lit(1)))


class RetractableCounts(LiveCounts):
    """Counts backed by a ``FACTS`` table, sorted by ``ENTITY`` if set and stored by day if not."""

    ENTITY: str | None = None
    FACTS: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scratch = new_temp_path(spark, "batch")
        self._history = LayeredTable(
            spark, f"{folder}/facts", self.FACTS, self._facts, self.ENTITY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        count_deltas, new_facts = self._revise(batch)
        self._table.merge(count_deltas, batch_id)
        self._history.add(new_facts, batch_id)

    @abstractmethod
    def _revise(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the count deltas and new facts for a batch."""

    @abstractmethod
    def _facts(self, rows: DataFrame) -> DataFrame:
        """Compact events or facts into the minimal set of facts that gives the same counts."""


class RecomputedEntityCounts(RetractableCounts):
    """Recounts a batch's entities before and after the batch. Suits entities with few facts."""

    def _revise(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        batch_facts = materialize(self._facts(batch), f"{self._scratch}/seen")
        stored_facts = materialize(
            self._history.changes_for(batch_facts), f"{self._scratch}/known"
        )
        new_facts = self._facts(stored_facts.unionByName(batch_facts)).subtract(
            stored_facts
        )
        return self._count(build_signed_changelog(stored_facts, batch_facts)), new_facts

    @abstractmethod
    def _count(self, facts: DataFrame) -> DataFrame:
        """Aggregate signed facts, which may contain duplicates, into count deltas."""


class LiveNewUsers(RecomputedEntityCounts):
    """New users per day and source. An earlier event backdates a user under all their sources."""

    SOURCES = (FEED, MESSAGES)
    ENTITY = "user_id"
    FACTS = "user_id bigint, source string, date date"
    SCHEMA = "reg_date date, source string, new_users bigint"
    DATED_BY = "reg_date"
    COUNTS = ("new_users",)

    def prepare(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return union_app_events(feed, messages).select("user_id", "source", "date")

    def _facts(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "source").agg(F.min("date").alias("date"))

    def _count(self, facts: DataFrame) -> DataFrame:
        return (
            with_first_date(facts, "user_id", "sign", name="reg_date")
            .select("user_id", "sign", "reg_date", "source")
            .distinct()
            .groupBy("reg_date", "source")
            .agg(F.sum("sign").alias("new_users"))
        )


class LivePostFreshness(RecomputedEntityCounts):
    """New and old posts per day. An earlier event makes a post old on its former first day."""

    SOURCES = (FEED,)
    ENTITY = "post_id"
    FACTS = "post_id bigint, date date"
    SCHEMA = "date date, type string, posts bigint"
    DATED_BY = "date"
    COUNTS = ("posts",)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return post_events(feed).select("post_id", "date")

    def _facts(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def _count(self, facts: DataFrame) -> DataFrame:
        post_days = with_first_date(facts.distinct(), "post_id", "sign")
        return post_days.groupBy("date", post_type()).agg(F.sum("sign").alias("posts"))


class LiveConversion(RetractableCounts):
    """Views per hour, and how many converted to a like by the same user within ten minutes.

    Views and likes are stored by day, so a batch reads only the days within ten minutes of its
    events.
    """

    SOURCES = (FEED,)
    WITHIN = timedelta(minutes=10)
    PAIR = ("user_id", "post_id")
    SHUFFLE_KEY = ("user_id", "hour_start")
    FACTS = (
        "user_id bigint, post_id bigint, action string, time timestamp_ntz, date date"
    )
    SCHEMA = "hour_start timestamp_ntz, views bigint, converted_views bigint"
    DATED_BY = "hour_start"
    COUNTS = ("views", "converted_views")

    def prepare(self, feed: DataFrame) -> DataFrame:
        events = post_events(feed).filter(is_view() | is_like())
        return events.select(*self.PAIR, "action", "time", "date")

    def _facts(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def _measure(self, batch: DataFrame) -> tuple[Counter[int], set[str]]:
        """Compute a batch's row count per bucket and the dates it can affect, in a single pass."""
        dates = F.array(
            *(day_of(F.col("time") + sign * self.WITHIN) for sign in (-1, 1))
        )
        tracker = PartitionTracker(batch, dates)
        bucket_sizes = count_rows_per_bucket(
            self._in_hours(tracker.rows), self.SHUFFLE_KEY
        )
        # Spark can optimize the tracker's observation out of a plan that turns out to be empty.
        return bucket_sizes, tracker.touched() if bucket_sizes else set()

    def _known(self, batch: DataFrame, affected_dates: set[str]) -> DataFrame:
        """Return the stored events on ``affected_dates`` for the batch's user-post pairs."""
        date_filter = F.col("date").isin(
            [F.lit(day).cast("date") for day in affected_dates]
        )
        return filter_by_batch_keys(
            self._history.changes().filter(date_filter), batch, *self.PAIR
        )

    def _in_hours(self, events: DataFrame) -> DataFrame:
        """Assign each event to its hour.

        Likes early enough to convert a view in the previous hour are also copied to that hour, with
        ``lent`` set to 1.
        """
        time = F.col("time")
        earliest_view = F.when(is_like(), time - self.WITHIN).otherwise(time)
        hours = F.array_distinct(
            F.array(floor_to_hour(time), floor_to_hour(earliest_view))
        )
        return events.select("*", F.posexplode(hours).alias("lent", "hour_start")).drop(
            "date"
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("conversion", F.col("converted_views") / F.col("views"))
        )

    def _revise(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find new events and newly converted views with a single shuffle by user and hour."""
        bucket_sizes, affected_dates = self._measure(batch)
        stored_facts = materialize(
            self._known(batch, affected_dates), f"{self._scratch}/known"
        )
        stored_events = self._in_hours(stored_facts).withColumn("stored", F.lit(True))
        events = stored_events.unionByName(
            self._in_hours(batch).withColumn("stored", F.lit(False))
        )
        bucket_sizes += count_rows_per_bucket(stored_events, self.SHUFFLE_KEY)
        changes = apply_by_key_bucket(
            events, self.SHUFFLE_KEY, self._changes, bucket_sizes
        )
        changes = materialize(changes, f"{self._scratch}/changes")
        time = F.col("time")
        count_deltas = (
            changes.filter(is_view())
            .groupBy(floor_to_hour(time).alias("hour_start"))
            .agg(
                F.count_if("new").alias("views"),
                F.count_if("gained").alias("converted_views"),
            )
        )
        new_facts = changes.filter("new").select(
            *self.PAIR, "action", time, day_of(time).alias("date")
        )
        return count_deltas, new_facts

    def _changes(self, events: DataFrame) -> DataFrame:
        """Return new events (``new``) and newly converted views (``gained``).

        To avoid joining views to likes, a running minimum finds the next like for each user, post
        and hour.
        """
        time, is_stored = F.col("time"), F.col("stored")
        partition_keys = [*self.PAIR, "hour_start"]
        lookahead_window = Window.partitionBy(*partition_keys).orderBy(time.desc())

        def is_followed_by(like_condition: Column) -> Column:
            next_like = F.min(F.when(like_condition, time)).over(lookahead_window)
            return (next_like <= time + self.WITHIN).eqNullSafe(True)

        was_converted = is_stored & is_followed_by(is_like() & is_stored)
        return (
            events.groupBy(*partition_keys, "time", "action", "lent")
            .agg(F.bool_or(is_stored).alias("stored"))
            .withColumns(
                {
                    "new": ~is_stored,
                    "gained": is_view() & is_followed_by(is_like()) & ~was_converted,
                }
            )
            .filter((F.col("lent") == 0) & (F.col("new") | F.col("gained")))
            .select(*self.PAIR, "action", "time", "new", "gained")
        )
