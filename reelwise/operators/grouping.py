"""Connected components of the movie similarity graph and k-means clustering of users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import flat, matrix_to_list_array, matrix
from reelwise.kernels.cells import find_nearest_centroids
from reelwise.kernels.matching import extract_vectors
from reelwise.operators.skew import salted_join
from reelwise.runtime import materialize, materialize_step, create_small_dataframe

# Graphs with at most this many edges are processed in a single task.
SMALL_GRAPH_MAX_EDGES = 100_000
# Unit vectors closer than this differ only by floating-point error.
DISTANCE_TOLERANCE = 1e-12


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Return ``(node, group_id, group_size)`` given distinct ``node`` rows and ``(a, b)`` edges.

    Each component's ``group_id`` is its smallest node id.
    """
    labelled = nodes.join(label_components(edges, max_local_edges), "node", "left")
    labels = materialize(
        labelled.select("node", F.coalesce("label", "node").alias("label"))
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labels, components, ["label"]).drop("label")


def label_components(
    edges: DataFrame, max_local_edges: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Return ``(node, label)`` for the endpoints of ``(a, b)`` edges.

    The label is a representative node of the component. Each contraction step relabels every node
    as its neighbour with the lowest hash. This shrinks even a long path by a constant fraction,
    so the number of steps is logarithmic in the graph size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_canonicalize_edges(edges))
    label_history = []
    while edges.count() > max_local_edges:
        labels = materialize_step(
            _find_min_hash_neighbours(edges, seed=len(label_history))
        )
        for col in ("a", "b"):
            relabelled = salted_join(
                edges, labels.withColumnRenamed("node", col), [col]
            )
            edges = relabelled.drop(col).withColumnRenamed("label", col)
            edges = materialize_step(
                edges.distinct() if col == "a" else _canonicalize_edges(edges)
            )
        label_history.append(labels)

    base_labels = edges.repartition(1).mapInArrow(
        _label_small_graph, "node bigint, label bigint"
    )
    labels = materialize(base_labels)
    for step_labels in reversed(label_history):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        resolved = salted_join(step_labels, final_labels, ["label"], "left")
        labels = materialize(
            resolved.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(col, F.lit(seed)) for col in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("label"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("label", "draw").alias("label"))


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components in memory using union-find by smallest root, with path compression."""
    endpoints = [np.stack([flat(batch["a"]), flat(batch["b"])]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "label"])


def cluster_users(
    users: DataFrame, k: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster users by running k-means on their L2-normalized vectors.

    Returns the assignments ``(uid, group_id, distance, group_size)`` and the centroids
    ``(group_id, centre)``. Zero vectors cannot be normalized and are left unassigned.
    """
    is_nonzero = F.exists("features", lambda value: value != 0)

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit_vectors = matrix_to_list_array(extract_vectors(batch, by_cosine=True))
            yield pa.record_batch([batch["uid"], unit_vectors], names=["uid", "unit"])

    points = materialize(
        users.filter(is_nonzero).mapInArrow(normalize, "uid bigint, unit array<double>")
    )
    centroids = []
    if not points.isEmpty():
        features = points.select(array_to_vector("unit").alias("features"))
        centroids = KMeans(k=k, seed=seed, tol=1e-3).fit(features).clusterCenters()

    # k-means can return too few centroids or empty clusters; reseed from the farthest points.
    while True:
        assignments = materialize(_assign_clusters(points, np.array(centroids)))
        cluster_stats = assignments.groupBy("group_id").agg(
            F.count("*").alias("size"),
            F.max(F.struct("distance", "uid")).alias("farthest"),
        )
        clusters = sorted(cluster_stats.collect())
        max_distance, uid = max(
            (cluster.farthest for cluster in clusters), default=(0, None)
        )
        if len(clusters) == k or max_distance <= DISTANCE_TOLERANCE:
            break
        centroids = [centroids[cluster.group_id] for cluster in clusters]
        centroids.append(np.array(points.filter(F.col("uid") == uid).first().unit))

    sizes = {cluster.group_id: cluster.size for cluster in clusters}
    size_array = F.lit([sizes.get(cluster_id, 0) for cluster_id in range(k)]).cast(
        "array<bigint>"
    )
    all_users = assignments.withColumn(
        "group_size", F.get(size_array, "group_id")
    ).unionByName(users.filter(~is_nonzero).select("uid"), allowMissingColumns=True)
    centroid_rows = [
        (cluster_id, centroids[cluster_id].tolist()) for cluster_id in sizes
    ]
    schema = "group_id int, centre array<double>"
    return all_users, create_small_dataframe(users.sparkSession, centroid_rows, schema)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster_ids, distances = find_nearest_centroids(
                matrix(batch["unit"]), centroids
            )
            yield pa.record_batch(
                [batch["uid"], cluster_ids, distances],
                names=["uid", "group_id", "distance"],
            )

    return points.mapInArrow(assign, "uid bigint, group_id int, distance double")
