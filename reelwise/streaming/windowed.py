"""Each user's top rating per event-time window, and the recommendation derived from it."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.clock import window_start
from reelwise.operators.messages import delay_seconds, event_time, extract_ratings
from reelwise.operators.neighbours import nearest_other
from reelwise.operators.ranking import first_per_key, latest_first
from reelwise.runtime import run_concurrently, create_small_dataframe
from reelwise.sources.store import FolderStore, Store
from reelwise.sources.versions import VersionedTable
from reelwise.streaming.hourly_log import HourlyLog
from reelwise.streaming.job import MicroBatch, StreamJob, TableReader
from reelwise.streaming.periods import PeriodJob

USER_WINDOW_KEYS = ["uid", "window_start"]
WINDOW_RATING_SCHEMA = (
    "window_start timestamp, uid bigint, rated_mid bigint, rating double,"
    " event_time timestamp, msg_id bigint"
)


class WindowConfig(NamedTuple):
    """Event-time window settings. A message delayed by more than ``max_delay`` is late."""

    length: timedelta = timedelta(minutes=5)
    max_delay: timedelta = timedelta(minutes=10)

    def on_time(self, messages: DataFrame) -> DataFrame:
        """Return the on-time ratings as ``WINDOW_RATING_SCHEMA`` rows."""
        return (
            extract_ratings(messages)
            .filter(delay_seconds() <= self.max_delay.total_seconds())
            .select(
                window_start(event_time(), int(self.length.total_seconds())).alias(
                    "window_start"
                ),
                "uid",
                F.col("mid").alias("rated_mid"),
                "rating",
                event_time().alias("event_time"),
                "msg_id",
            )
        )

    def set_late_aside(self, batch: MicroBatch, out: FolderStore) -> None:
        """Append a batch's late ratings to ``late_messages``."""
        late_df = extract_ratings(batch.rows).filter(
            delay_seconds() > self.max_delay.total_seconds()
        )
        out.append_once("late_messages", late_df, batch.token)


class BestRatingWindows(StreamJob):
    """Upsert each user's top rating per window into ``best_ratings`` while the window is open.

    On-time messages are included regardless of processing time. Late ones go to ``late_messages``.
    """

    def __init__(self, out: FolderStore, windowing: WindowConfig = WindowConfig()):
        super().__init__(out)
        self.windowing = windowing
        self.table = VersionedTable(
            out.root / "best_ratings",
            "window_start timestamp, uid bigint, rating double",
            lambda df: df.groupBy(USER_WINDOW_KEYS).agg(
                F.max("rating").alias("rating")
            ),
        )

    def process(self, batch: MicroBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(
                self.windowing.on_time(batch.rows), batch.version
            ),
            lambda: self.windowing.set_late_aside(batch, self.out),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class WindowedRecommender(PeriodJob):
    """Per user and window, write the top-rated movie and its nearest neighbour.

    Late messages go to ``late_messages``, so a window closes once broker time passes its end plus
    the allowed lateness. It is then written to ``window_recommend``. If an on-time message is
    delivered after that, the window's row is upserted.

    Args:
        tables: Store for ``window_recommend``. Defaults to ``out``.
    """

    TABLE = "window_recommend"
    COLUMNS = "window_start timestamp, uid bigint, rated_mid bigint, rating double, mid bigint"

    def __init__(
        self,
        out: FolderStore,
        similarities: TableReader,
        tables: Store | None = None,
        windowing: WindowConfig = WindowConfig(),
    ):
        super().__init__(
            out,
            WINDOW_RATING_SCHEMA,
            "window_start",
            windowing.length + windowing.max_delay,
        )
        self.similarities = similarities
        self.tables = tables or out
        self.windowing = windowing
        self.log = HourlyLog(
            out, "window_winners", WINDOW_RATING_SCHEMA, "window_start", prefix="window"
        )

    def rows_of(self, messages: DataFrame) -> DataFrame:
        return self.windowing.on_time(messages)

    def reduce(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, USER_WINDOW_KEYS, latest_first("rating", "event_time", "msg_id")
        )

    def set_aside(self, batch: MicroBatch) -> None:
        self.windowing.set_late_aside(batch, self.out)

    def write(self, batch: MicroBatch) -> None:
        top_ratings, keys_to_replace = batch.rows, None
        time_range = self.log.span_of(top_ratings)
        if (previous_df := self.log.earlier(time_range, batch)) is not None:
            merged_df = self.reduce(top_ratings.unionByName(previous_df))
            top_ratings = batch.keep(merged_df.join(previous_df, "msg_id", "left_anti"))
            updated_keys = top_ratings.select(USER_WINDOW_KEYS).join(
                previous_df, USER_WINDOW_KEYS, "left_semi"
            )
            keys_to_replace = None if updated_keys.isEmpty() else updated_keys
        top_ratings = self.log.append(top_ratings, time_range, batch)
        similarities = batch.narrow(
            self.similarities(), top_ratings.selectExpr("rated_mid AS mid")
        )
        recommendations = top_ratings.join(
            nearest_other(similarities), "rated_mid", "left"
        )
        recommendations = recommendations.select(
            "window_start", "uid", "rated_mid", "rating", "mid"
        )
        self.tables.append_once(
            self.TABLE, recommendations, batch.token, replacing=keys_to_replace
        )

    def result(self) -> DataFrame:
        if not self.tables.exists(self.TABLE):
            return create_small_dataframe(self.spark, [], self.COLUMNS)
        return self.tables.read(self.TABLE)
