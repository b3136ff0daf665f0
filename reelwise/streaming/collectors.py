"""Streaming ingestion jobs for log lines, raw messages and latest ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.operators.messages import (
    event_time,
    extract_ratings,
    get_rejected_messages,
    extract_star_ratings,
)
from reelwise.operators.ranking import first_per_key, latest_first
from reelwise.operators.ratings import PAIR_KEYS
from reelwise.runtime import run_concurrently
from reelwise.sources.schemas import TABLE_SCHEMAS
from reelwise.sources.store import FolderStore
from reelwise.sources.versions import VersionedTable
from reelwise.streaming.hourly_log import DeliveryLog
from reelwise.streaming.job import MicroBatch, StreamJob


class LogIngest(StreamJob):
    """Parse log lines into ``logged_ratings`` and write invalid lines to ``rejected_lines``."""

    def __init__(self, out: FolderStore):
        super().__init__(out)
        self.schema = StructType.fromDDL(
            "topic string, uid bigint, mid bigint, rating double"
        )

    def process(self, batch: MicroBatch) -> None:
        valid_df = extract_ratings(batch.rows).select(self.schema.names)
        rejected_df = get_rejected_messages(batch.rows)
        run_concurrently(
            self.spark,
            lambda: self.out.append_once("logged_ratings", valid_df, batch.token),
            lambda: self.out.append_once("rejected_lines", rejected_df, batch.token),
        )

    def result(self) -> DataFrame:
        ratings = self.out.read("logged_ratings", self.schema)
        return ratings.groupBy(ratings.columns).agg(F.count("*").alias("line_count"))


class MessageArchive(StreamJob):
    """Archive deduplicated raw messages in ``message_archive``, partitioned by date and hour."""

    def __init__(self, out: FolderStore):
        super().__init__(out)
        self.log = DeliveryLog(out, "message_archive", TABLE_SCHEMAS["rating_messages"])

    def process(self, batch: MicroBatch) -> None:
        self.log.admit(batch.rows, batch)

    def result(self) -> DataFrame:
        return self.log.read()


class RatingUpsert(StreamJob):
    """Upsert the latest rating per user and movie, seeded from the valid ratings in ``history``.

    The rating with the latest event time is kept regardless of arrival order. On a tie, a streamed
    message takes precedence over a historical row.
    """

    def __init__(self, out: FolderStore, history: DataFrame):
        super().__init__(out)
        order_by = latest_first("rated_at", "is_live", "position")
        self.table = VersionedTable(
            out.root / "current_ratings",
            "uid bigint, mid bigint, rating double, rated_at timestamp, is_live boolean,"
            " position bigint",
            lambda df: first_per_key(df, PAIR_KEYS, order_by),
            bucket_by="uid",
        )
        initial_df = history.withColumns(
            {"is_live": F.lit(False), "position": F.col("rating_id")}
        )
        self.table.replace(initial_df, version=0)

    def process(self, batch: MicroBatch) -> None:
        updates_df = extract_star_ratings(batch.rows).withColumns(
            {
                "rated_at": event_time(),
                "is_live": F.lit(True),
                "position": F.col("msg_id"),
            }
        )
        self.table.upsert(updates_df, batch.version)

    def result(self) -> DataFrame:
        origin = F.when(F.col("is_live"), "stream").otherwise("stored")
        return self.table.read().select(
            *PAIR_KEYS, "rating", "rated_at", origin.alias("origin")
        )
