"""Arithmetic on factor vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.kernels.cells import ZERO_VECTOR_COSINE
from reelwise.kernels.selection import TIE_SCALE

# Longer unrolled sums would exceed the JVM's method size limit for JIT compilation.
MAX_UNROLLED_LENGTH = 32


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Compute the dot product of two array columns, given by name.

    For a small, known ``length`` the sum is unrolled so that it benefits from code generation;
    higher-order functions are interpreted row by row.
    """
    if length and length <= MAX_UNROLLED_LENGTH:
        terms = [f"get(`{left}`, {i}) * get(`{right}`, {i})" for i in range(length)]
        return F.expr(" + ".join(["0D", *terms]))
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: str, length: int | None = None) -> Column:
    """Compute the Euclidean norm of an array column, given by name."""
    return F.sqrt(dot(vector, vector, length))


def cosine_similarity(
    dot_product: Column, left_norm: Column, right_norm: Column
) -> Column:
    """Compute cosine similarity; return -1 if either vector is zero, or null if either is null."""
    norm_product = left_norm * right_norm
    return F.when(norm_product == 0, ZERO_VECTOR_COSINE).otherwise(
        dot_product / norm_product
    )


def rounded_score_desc(score: Column | str) -> Column:
    """Return a descending sort key rounded to nine decimals, so float noise does not break ties."""
    score = F.col(score) if isinstance(score, str) else score
    return F.rint(score * TIE_SCALE).desc()
