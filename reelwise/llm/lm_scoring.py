"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context. Its probability is the
predicted probability of its symbol times the token's relative corpus frequency within that symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.kernels.arrays import flat, pieces
from reelwise.llm.blocks import map_text_batches, sum_runs, iter_text_blocks, utf8_bytes
from reelwise.llm.lm_vocabulary import MAX_BROADCAST_TOKENS, SYMBOL_TYPE, Vocabulary
from reelwise.llm.window_network import NetworkShape, RmsProp, WindowNetwork
from reelwise.operators.skew import salted_join
from reelwise.runtime import create_small_dataframe
from reelwise.sources.folders import Folder
from reelwise.sources.store import FolderStore

BLOCK_BYTES = 2 << 20
BATCH_TOKENS = 8192
WEIGHTS_PER_ROW = 256
SAMPLING_BUCKETS = 1 << 20
NETWORK_SCHEMA = (
    "reach int, embedding int, hidden int, branching array<int>, weights array<float>"
)


class TrainingSchedule(NamedTuple):
    """Settings for one training epoch, with ``stage_ends`` as cumulative fractions of documents.

    In each stage, every task trains a network replica on its partition and the weights are averaged
    (McDonald et al., "Distributed training strategies for the structured perceptron", 2010). Early
    stages are short so that the replicas' hidden units align before they diverge. A task with
    little data repeats it until it reaches ``min_steps`` optimizer steps.
    """

    stage_ends: tuple[float, ...] = (0.1, 0.4, 1.0)
    learning_rate: float = 0.02
    min_steps: int = 40
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a window network, its vocabulary and the encoded training corpus.

    ``corpus`` is not saved, so it is ``None`` on a loaded model.
    """

    vocabulary: Vocabulary
    corpus: DataFrame | None
    network: WindowNetwork

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        shape: NetworkShape = NetworkShape(),
        schedule: TrainingSchedule = TrainingSchedule(),
        max_broadcast: int = MAX_BROADCAST_TOKENS,
    ) -> "MaskedModel":
        """Build the vocabulary from all rows, then train on every token. No text is shuffled."""
        vocabulary = Vocabulary.count(documents, shape.symbols, max_broadcast)
        corpus = vocabulary.encode(documents)
        network = WindowNetwork.from_counts(
            shape, vocabulary.symbol_counts, schedule.seed
        )
        split_key = (
            F.pmod(F.xxhash64("doc_id", F.lit(schedule.seed)), F.lit(SAMPLING_BUCKETS))
            / SAMPLING_BUCKETS
        )
        for start, end in pairwise((0.0, *schedule.stage_ends)):
            network = _train_stage(
                corpus.filter((split_key >= start) & (split_key < end)),
                network,
                schedule,
            )
        return cls(vocabulary, corpus, network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the network and all token counts to a new directory."""

        def write_model(staging_path: str) -> None:
            store = FolderStore(spark, staging_path)
            network_row = (*self.network.shape, self.network.weights)
            store.create(
                "network", create_small_dataframe(spark, [network_row], NETWORK_SCHEMA)
            )
            self.vocabulary.save(store)

        Folder(spark, path).create(write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        """Load the model saved at ``path`` to score new documents on the same scale."""
        store = FolderStore(spark, path)
        row = store.read("network").first()
        shape = NetworkShape(row.reach, row.embedding, row.hidden, tuple(row.branching))
        network = WindowNetwork(shape, np.array(row.weights, np.float32))
        return cls(Vocabulary.load(store), None, network)

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, n_tokens, log_likelihood, pseudo_perplexity)`` for each document.

        Scores the training corpus by default. ``log_likelihood`` is the sum of natural log
        probabilities over the full text. Null or empty text has no tokens, a log-likelihood of 0
        and a null perplexity. Duplicates and rows with a null id are scored normally. Extra columns
        are ignored, and empty input returns no rows.
        """
        if documents is None and self.corpus is None:
            raise ValueError("a loaded model needs documents to score")
        encoded = (
            self.corpus if documents is None else self.vocabulary.encode(documents)
        )
        occurrences = encoded.select("row", F.explode("rare_tokens").alias("token"))
        repeated_tokens = self.vocabulary.rare.filter(F.col("count") > 1)
        corrections = salted_join(occurrences, repeated_tokens, ["token"]).groupBy(
            "row"
        )
        corrections = corrections.agg(F.sum(F.log("count")).alias("gain"))
        log_likelihood = F.col("log_chance") + F.col("log_share") + F.zeroifnull("gain")
        predictions = _predict(encoded.drop("rare_tokens"), self.network)
        return predictions.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            F.exp(F.try_divide(-log_likelihood, F.col("n_tokens"))).alias(
                "pseudo_perplexity"
            ),
        )


def _predict(encoded: DataFrame, network: WindowNetwork) -> DataFrame:
    """Replace every row's ``symbols`` with ``log_chance``, the sum of their log-probabilities."""

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES, "symbols"):
            symbols, positions = _pad(block, network.shape)
            log_probs = [
                network.log_chances(symbols, batch)
                for batch in pieces(positions, BATCH_TOKENS)
            ]
            doc_log_probs = sum_runs(
                np.concatenate([[], *log_probs]), flat(block["n_tokens"])
            )
            yield block.drop_columns("symbols").append_column(
                "log_chance", pa.array(doc_log_probs)
            )

    base_schema = encoded.drop("symbols").schema.toDDL()
    return map_text_batches(
        encoded, predict_partition, f"{base_schema}, log_chance double"
    )


def _train_stage(
    encoded: DataFrame, initial_network: WindowNetwork, schedule: TrainingSchedule
) -> WindowNetwork:
    shape = initial_network.shape
    weights = initial_network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shape, weights.copy())
        optimizer = RmsProp(network.weights, schedule.learning_rate)
        rng = np.random.default_rng([schedule.seed, TaskContext.get().partitionId()])

        def train_on_block(symbols: np.ndarray, positions: np.ndarray) -> None:
            for batch in pieces(rng.permutation(positions), BATCH_TOKENS):
                optimizer.step(network.gradient(symbols, batch))

        num_tokens, last_block = 0, None
        for block in iter_text_blocks(batches, BLOCK_BYTES, "symbols"):
            symbols, positions = _pad(block, shape)
            if len(positions):
                num_tokens = num_tokens + len(positions)
                last_block = (symbols, positions)
                train_on_block(symbols, positions)
        if last_block:
            while optimizer.steps < schedule.min_steps:
                train_on_block(*last_block)
            chunks = pieces(network.weights, WEIGHTS_PER_ROW)
            columns = [
                np.arange(len(chunks)),
                pa.array(chunks),
                np.full(len(chunks), float(num_tokens)),
            ]
            yield pa.record_batch(columns, ["row", "weights", "tokens"])

    training_data = encoded.select("n_tokens", "symbols")
    replicas = map_text_batches(
        training_data,
        train_partition,
        "row bigint, weights array<float>, tokens double",
    )
    weighted_mean = Summarizer.mean(array_to_vector("weights"), F.col("tokens"))
    mean_weights = dict(replicas.groupBy("row").agg(weighted_mean).collect())
    if not mean_weights:
        return initial_network
    chunks = [mean_weights[chunk_id].toArray() for chunk_id in sorted(mean_weights)]
    return WindowNetwork(shape, np.concatenate(chunks, dtype=np.float32))


def _pad(block: pa.RecordBatch, shape: NetworkShape) -> tuple[np.ndarray, np.ndarray]:
    """Pad both sides of each document in a block and return the symbols and token positions."""
    padding_before = np.repeat(
        shape.reach * np.arange(1, len(block) + 1), flat(block["n_tokens"])
    )
    positions = np.arange(len(padding_before)) + padding_before
    symbols = np.full(
        len(positions) + shape.reach * (len(block) + 1), shape.symbols, SYMBOL_TYPE
    )
    symbols[positions] = np.frombuffer(utf8_bytes(block["symbols"])[0], SYMBOL_TYPE)
    return symbols, positions
