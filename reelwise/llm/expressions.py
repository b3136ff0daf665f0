"""Building blocks for operators that are written as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 128
TEXT_BLOCK_SIZE = 256

Substring = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter where or how often it is used.

    A named column has no such guarantee, as the optimizer may inline it into a filter or a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate (e.g. sum or max) over an integer array, starting from 0.

    Appending to an array copies it, so the scan runs in small blocks, each initialized with the
    aggregate of all preceding blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(SCAN_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def with_substrings(text: Column, body: Callable[[Substring], Column]) -> Column:
    """Return ``body(substring)``; ``substring(start, end)`` slices ``text`` by 0-based code point.

    ``substr`` scans from the first character, so many calls on one text take quadratic time. Here
    the text is split into blocks once, and each substring reads only the blocks it overlaps.
    """

    def apply_body(blocks: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            block_indices = F.sequence(
                *[(offset / TEXT_BLOCK_SIZE).cast("int") for offset in (start, end)]
            )
            block_text = F.array_join(
                F.transform(block_indices, lambda index: F.get(blocks, index)), ""
            )
            return F.substr(block_text, start % TEXT_BLOCK_SIZE + 1, end - start)

        return body(substring)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK_SIZE}}}+"), 0),
        apply_body,
    )
