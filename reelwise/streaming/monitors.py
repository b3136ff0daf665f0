"""Streaming monitors for traffic and model error. Their metrics are additive across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.clock import MINUTE, window_start
from reelwise.functions.vectors import dot
from reelwise.operators.evaluation import root_mean, squared_error
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.messages import parse_messages, extract_star_ratings
from reelwise.operators.ratings import compute_pair_moments
from reelwise.sources.store import FolderStore
from reelwise.sources.versions import VersionedTable, summed_by
from reelwise.streaming.hourly_log import RATING_DELIVERY, DeliveryLog
from reelwise.streaming.job import MicroBatch, StreamJob


class TrafficMonitor(StreamJob):
    """Count deliveries and distinct valid, ignored and rejected messages per minute and topic."""

    def __init__(self, out: FolderStore):
        super().__init__(out)
        log_schema = "msg_id bigint, received_at timestamp, topic string, status string"
        self.log = DeliveryLog(out, "counted_messages", log_schema)
        self.table = VersionedTable(
            out.root / "traffic",
            "batch_start timestamp, topic string, deliveries bigint, messages bigint, good bigint,"
            " ignored bigint, rejected bigint",
            summed_by("batch_start", "topic"),
        )

    def process(self, batch: MicroBatch) -> None:
        group_keys = [window_start("received_at", MINUTE).alias("batch_start"), "topic"]
        one = F.lit(1).cast("bigint")
        status = F.col("status")
        message_counts = self.log.admit(parse_messages(batch.rows), batch).select(
            *group_keys,
            one.alias("messages"),
            F.when(status == "ok", one).alias("good"),
            F.when(status == "ignored", one).alias("ignored"),
            F.when(~status.isin("ok", "ignored"), one).alias("rejected"),
        )
        delivery_counts = batch.rows.select(*group_keys, one.alias("deliveries"))
        counts = delivery_counts.unionByName(message_counts, allowMissingColumns=True)
        self.table.upsert(counts, batch.version)

    def result(self) -> DataFrame:
        return self.table.read()


class ErrorMonitor(StreamJob):
    """Track a model's RMSE and coverage on the live ratings, per ``received_at`` window."""

    def __init__(
        self, out: FolderStore, model: FactorModel, window_seconds: int = 5 * MINUTE
    ):
        super().__init__(out)
        self.model = model
        self.window_seconds = window_seconds
        self.log = DeliveryLog(out, "scored_messages", RATING_DELIVERY)
        self.table = VersionedTable(
            out.root / "live_error",
            "window_start timestamp, rating_count bigint, scored_count bigint, errors double",
            summed_by("window_start"),
        )

    def process(self, batch: MicroBatch) -> None:
        ratings = self.log.admit(extract_star_ratings(batch.rows), batch).withColumn(
            "window_start", window_start("received_at", self.window_seconds)
        )
        batch_model = FactorModel(
            batch.keep(batch.narrow(self.model.users, ratings.select("uid"))),
            batch.keep(batch.narrow(self.model.movies, ratings.select("mid"))),
        )
        pair_moments = batch_model.attach(compute_pair_moments(ratings, "window_start"))
        squared_errors = squared_error(
            dot("user_vector", "movie_vector", self.model.rank)
        )
        metrics_df = pair_moments.withColumn("errors", squared_errors).select(
            "window_start",
            F.col("count").alias("rating_count"),
            F.when(F.col("errors").isNotNull(), F.col("count")).alias("scored_count"),
            "errors",
        )
        self.table.upsert(metrics_df, batch.version)

    def result(self) -> DataFrame:
        metrics_df = self.table.read()
        return metrics_df.withColumn("rmse", root_mean("errors", "scored_count")).drop(
            "errors"
        )
