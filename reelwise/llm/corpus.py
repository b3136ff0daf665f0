"""Helpers for reading a corpus and filtering its documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.runtime import prepare_lookup_table, materialize, parallelism
from reelwise.sources.store import FolderStore

# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small to give every core a split."""
    store = FolderStore(spark, data_dir)
    n_cores = parallelism(spark)
    df = store.read(table_name)
    is_small = store.folder(table_name).size() < n_cores * MIN_SPLIT_BYTES
    return materialize(df.repartition(n_cores)) if is_small else df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``(doc_id, text, *extra_columns)`` with sanitized, non-null text."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_columns
    )


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes rows with null or duplicate ids."""
    return F.xxhash64(sanitize_text())


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded_keys`` on ``(doc_id, text_hash)``.

    The keys are counted first. If they are small enough to broadcast, no text is shuffled.
    """
    return _join_document_keys(documents, excluded_keys, "left_anti").select("row.*")


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one arbitrary matching document per ``(doc_id, text_hash)`` in ``selected_keys``."""
    return (
        _join_document_keys(documents, selected_keys, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _join_document_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup = prepare_lookup_table(
        keys.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash")
    )
    keyed_documents = documents.select(
        join_key.alias("key"), F.struct("*").alias("row")
    )
    return keyed_documents.join(lookup, "key", how)
