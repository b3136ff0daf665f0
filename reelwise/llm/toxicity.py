"""A toxicity classifier regularised to avoid treating identity terms as toxic.

Abusive text often mentions an identity group, so a naive classifier also flags neutral mentions.
Each labelled sentence with an identity term is paired with a copy that swaps in another term, and
training penalises any difference between their scores (Garg et al., "Counterfactual fairness in
text classification through robustness", 2019).

The model is a sparse logistic regression on words and word stems, with non-negative weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.kernels.arrays import flat, list_lengths, flatten_lists, to_list_array
from reelwise.llm.blocks import map_text_batches, sum_runs, iter_text_blocks
from reelwise.llm.corpus import select_texts
from reelwise.llm.identity_terms import IDENTITY_TERMS, counterfactual_pairs
from reelwise.llm.paired_logistic import SparseColumns, fit_paired_logistic, sigmoid
from reelwise.llm.word_features import WordSets
from reelwise.runtime import materialize, create_small_dataframe
from reelwise.sources.folders import Folder

BLOCK_BYTES = 2 << 20
# Minimum ratio of a candidate feature's frequency in toxic texts to its frequency in clean texts.
MIN_LIFT = 4
# The log-likelihood ratios at which a feature's L1 penalty equals ``sparsity`` and at which it
# reaches its minimum. In between, the penalty is inversely proportional to the squared ratio.
USUAL_EVIDENCE = 10
AMPLE_EVIDENCE = 70


class ToxicitySettings(NamedTuple):
    """Training hyperparameters for the classifier.

    Training uses at most ``max_examples`` labelled documents and ``max_pairs`` of their sentences,
    both sampled by hash, and at most ``max_features`` words and stems. ``sparsity`` scales the L1
    penalty, and ``pairing`` scales the penalty on the squared difference within each pair.
    """

    max_examples: int = 20_000
    max_pairs: int = 20_000
    max_features: int = 2_000
    sparsity: float = 0.5
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with weights for whole words (suffixed with ``$``) and stems (prefixes)."""

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on ``labels`` ``(doc_id, toxic)`` and the text of the matching documents.

        Labels with a null id, a null value or no matching document are dropped. A document with
        multiple labels is toxic if any label is. If several texts share an id, the first in sort
        order is used. With no labels, every score is just under 0.5.
        """
        examples = materialize(_labelled_sample(documents, labels, settings))
        if examples.isEmpty():
            return cls(-1e-6, {})
        feature_ratios = _select_features(examples, settings.max_features)
        features = pa.array(list(feature_ratios), pa.string())
        clipped_ratios = np.array(list(feature_ratios.values())).clip(
            max=AMPLE_EVIDENCE
        )
        featurized = _featurize(examples, features, "text").toArrow().sort_by("doc_id")
        bias, weights = fit_paired_logistic(
            _build_feature_matrix(featurized, len(features), text=1),
            flat(featurized["toxic"]),
            _counterfactual_differences(examples, features, settings),
            settings.sparsity * (USUAL_EVIDENCE / clipped_ratios) ** 2,
            settings.pairing,
        )
        return cls(
            bias,
            {
                name: float(value)
                for name, value in zip(feature_ratios, weights)
                if value
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``(feature, weight)`` rows to a new Parquet folder; the bias has a null feature."""
        rows = [(None, self.bias), *self.weights.items()]
        weights_df = create_small_dataframe(
            spark, rows, "feature string, weight double"
        ).coalesce(1)
        Folder(spark, path).create(weights_df.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the model saved at ``path``."""
        weights = dict(spark.read.parquet(path).select("feature", "weight").collect())
        return cls(weights.pop(None), weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, evidence)``: the toxicity probability and matched features.

        Every row is scored on its full text, including duplicates and rows with a null id. Null
        and empty texts get the model's lowest score. Other columns are ignored, and empty input
        returns no rows.
        """
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                matches = WordSets(block["text"]).find(features)
                counts = np.bincount(matches.texts, minlength=len(block))
                probs = sigmoid(
                    bias + sum_runs(weights[matches.features] * matches.values, counts)
                )
                matched_features = to_list_array(
                    counts, features.take(matches.features)
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "score": probs,
                        "evidence": matched_features,
                    }
                )

        schema = "doc_id bigint, score double, evidence array<string>"
        return map_text_batches(select_texts(documents), score_batches, schema)


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    doc_labels = (
        labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .dropna()
    )
    sampled_labels = _sample_by_hash(
        doc_labels, "doc_id", settings.max_examples, settings.seed
    )
    labelled = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _sample_by_hash(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``draw``, a seeded hash of ``key``."""
    df = materialize(
        df.withColumn("draw", F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5)
    )
    prefiltered = df.filter(F.col("draw") * df.count() <= 2 * size)
    return materialize(prefiltered.orderBy("draw").limit(size))


def _select_features(examples: DataFrame, max_features: int) -> dict[str, float]:
    """Return the features most associated with toxic texts and their log-likelihood ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            word_sets = WordSets(block["text"])
            labels = flat(block["toxic"])
            # The empty stem holds the totals over all words.
            totals = (
                [labels.sum()],
                [word_sets.sizes @ labels],
                [word_sets.sizes @ (1 - labels)],
            )
            yield pa.record_batch([[""], *np.array(totals, float)], columns)
            features = word_sets.all_features()
            matches = word_sets.find(features)
            is_toxic = labels[matches.texts]
            bin_weights = (
                is_toxic,
                matches.words * is_toxic,
                matches.words * (1 - is_toxic),
            )
            sums = [
                np.bincount(matches.features, weights).astype(float)
                for weights in bin_weights
            ]
            yield pa.record_batch([features, *sums], columns)

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            n * F.log((n + 1e-9) / (positives + negatives + 1e-9))
            for n in (positives, negatives)
        )

    columns = ["feature", "toxic_texts", "toxic", "clean"]
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = materialize(
        map_text_batches(
            examples,
            count_features,
            "feature string, toxic_texts double, toxic double, clean double",
        )
        .groupBy("feature")
        .agg(*[F.sum(name).alias(name) for name in columns[1:]])
        .filter(F.col("toxic_texts") > 1)
    )
    if not (totals := counts.filter(F.col("feature") == "").first()):
        return {}
    total_toxic = F.lit(totals.toxic)
    total_clean = F.lit(totals.clean)
    alternative_ll = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    top_features = (
        counts.filter(toxic * total_clean > MIN_LIFT * clean * total_toxic)
        .select(
            "feature",
            (alternative_ll - log_likelihood(total_toxic, total_clean)).alias("ratio"),
        )
        .orderBy(F.desc("ratio"), F.desc("feature"))
        .limit(max_features)
        .collect()
    )
    # A stem with the same counts as a longer feature adds no information and is less specific.
    redundant = {
        (feature[:end], ratio)
        for feature, ratio in top_features
        for end in range(len(feature))
    }
    return dict(row for row in map(tuple, top_features) if row not in redundant)


def _counterfactual_differences(
    examples: DataFrame, features: pa.Array, settings: ToxicitySettings
) -> SparseColumns:
    """Return the feature differences between each sampled sentence and its counterfactual."""
    pairs = counterfactual_pairs(examples, settings.identity_terms, settings.seed)
    pairs = _sample_by_hash(pairs, "sentence", settings.max_pairs, settings.seed)
    featurized = (
        _featurize(pairs, features, "sentence", "swapped").toArrow().sort_by("draw")
    )
    return _build_feature_matrix(featurized, len(features), sentence=1, swapped=-1)


def _featurize(df: DataFrame, features: pa.Array, *text_columns: str) -> DataFrame:
    """Replace each of ``text_columns`` with ``<name>_features`` and ``<name>_values``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES, text_columns[0]):
            for name in text_columns:
                matches = WordSets(block[name]).find(features)
                counts = np.bincount(matches.texts, minlength=len(block))
                block = block.append_column(
                    f"{name}_features", to_list_array(counts, matches.features)
                )
                block = block.append_column(
                    f"{name}_values", to_list_array(counts, matches.values)
                )
            yield block.drop_columns(list(text_columns))

    feature_fields = [
        f"{name}_features array<int>, {name}_values array<double>"
        for name in text_columns
    ]
    return df.mapInArrow(
        featurize_batches,
        ", ".join([df.drop(*text_columns).schema.toDDL(), *feature_fields]),
    )


def _build_feature_matrix(
    featurized: pa.Table, feature_count: int, **signs: int
) -> SparseColumns:
    """Build a sparse matrix from the signed sum of the named text columns' feature values."""
    entries = [
        (
            np.repeat(
                np.arange(len(featurized)), list_lengths(featurized[f"{name}_features"])
            ),
            flatten_lists(featurized[f"{name}_features"]),
            flatten_lists(featurized[f"{name}_values"]) * sign,
        )
        for name, sign in signs.items()
    ]
    return SparseColumns.of(
        (len(featurized), feature_count), *map(np.concatenate, zip(*entries))
    )
