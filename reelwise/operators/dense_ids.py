"""Map sparse 64-bit ids to and from the dense 32-bit ids required by Spark ML's ALS."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ranking import number_rows
from reelwise.operators.skew import join_lookup_tables
from reelwise.runtime import materialize

ENTITY_NAMES = {"uid": "user", "mid": "movie"}
MAX_DENSE_ID = 2**31 - 1


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(side, entity_id, rating_count)`` for every user and movie in a single scan."""
    ids = ratings.select([F.col(key).alias(side) for key, side in ENTITY_NAMES.items()])
    return (
        ids.unpivot([], ids.columns, "side", "entity_id")
        .groupBy("side", "entity_id")
        .agg(F.count("*").alias("rating_count"))
    )


@dataclass(frozen=True)
class IdDictionary:
    """A ``(side, entity_id, dense_id)`` mapping, indexed from 0 per side in entity id order."""

    entries: DataFrame

    @classmethod
    def of(cls, entities: DataFrame) -> "IdDictionary":
        """Assign dense ids to distinct ``(side, entity_id)`` rows, preserving other columns."""
        numbered = number_rows(entities, ["side"], ["entity_id"], "n")
        index = F.col("n") - 1
        dense_id = F.when(index <= MAX_DENSE_ID, index.cast("int")).otherwise(
            F.raise_error("too many distinct ids for a 32-bit dictionary")
        )
        return cls(
            materialize(numbered.select(*entities.columns, dense_id.alias("dense_id")))
        )

    @cached_property
    def size(self) -> int:
        """The total number of user and movie entries."""
        return self.entries.count()

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``uid`` and ``mid``, where present in ``df``, with their dense ids."""
        return self._translate(df, "entity_id", "dense_id")

    def decode(self, df: DataFrame) -> DataFrame:
        """Map dense ids back to the original ids."""
        return self._translate(df, "dense_id", "entity_id")

    def _translate(self, df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        lookups = {
            key: self.entries.filter(F.col("side") == side).selectExpr(
                f"{source_col} AS {key}", f"{target_col} AS _new_{key}"
            )
            for key, side in ENTITY_NAMES.items()
            if key in df.columns
        }
        joined = join_lookup_tables(
            df, lookups, "inner", dict.fromkeys(lookups, self.size)
        )
        mapped = joined.withColumns({key: F.col(f"_new_{key}") for key in lookups})
        return mapped.select(df.columns)
