"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. See the underlying operators for how nulls, empty and long texts, ties and duplicate rows
are handled. Every stage returns an empty table for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.decontamination import drop_contaminated
from reelwise.llm.packing import pack_documents
from reelwise.llm.quality import Cascade
from reelwise.llm.secret_scan import SecretScanner
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.runtime import create_small_dataframe
from reelwise.session import build_session
from reelwise.sources.store import FolderStore, get_output_store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return Cascade.plan(docs).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return drop_contaminated(docs, FolderStore(spark, sf_dir).read("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` in the affected rows. No rows are dropped."""
    return SecretScanner().redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids, their CRC-32 and its sequence position."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written atomically to ``out_dir`` as ``<name>.parquet`` and read back for
    the next stage. Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    store = get_output_store(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.exists(name)
            else store.create(name, stage(spark, docs, sf_dir))
        )
    return docs


def stage_counts(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Return ``(step, stage, rows_in, rows_out)`` for each completed stage in ``out_dir``."""
    store = FolderStore(spark, out_dir)
    names = [name for name, _ in STAGES if store.exists(name)]
    tables = [FolderStore(spark, sf_dir).read("documents"), *map(store.read, names)]
    counts = [table.count() for table in tables]
    rows = [
        (step, *stage) for step, stage in enumerate(zip(names, counts, counts[1:]), 1)
    ]
    return create_small_dataframe(
        spark, rows, "step int, stage string, rows_in bigint, rows_out bigint"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the row counts for each stage."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the Parquet tables documents and benchmark"
    )
    parser.add_argument("out_dir", help="the folder that gets one table for each stage")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, options.data_dir, options.out_dir)
    stage_counts(spark, options.data_dir, options.out_dir).show(truncate=False)


if __name__ == "__main__":
    main()
