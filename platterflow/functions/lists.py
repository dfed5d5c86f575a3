"""List aggregates and list expressions.

Spark's ``collect_list`` and ``collect_set`` drop NULL elements, while the
catalogue keeps them; wrapping the value in a struct keeps the NULL and the
struct is unwrapped afterwards.  Both aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collect_keeping_nulls(c: Column | str) -> Column:
    """Every value of the group, duplicates and NULLs kept, sorted (NULLs last)."""
    boxed = F.collect_list(F.struct(_col(c).alias("v")))
    return F.array_sort(F.transform(boxed, lambda s: s["v"]))


def distinct_keeping_nulls(c: Column | str) -> Column:
    """Distinct values of the group, a NULL listed once if present, sorted (NULLs last)."""
    boxed = F.collect_set(F.struct(_col(c).alias("v")))
    return F.array_sort(F.transform(boxed, lambda s: s["v"]))


def empty_if_null(c: Column | str, element_type: str = "string") -> Column:
    """A NULL list (no child rows after a left join) becomes ``[]``."""
    return F.coalesce(_col(c), F.array().cast(f"array<{element_type}>"))


def count_distinct_keeping_null(c: Column | str) -> Column:
    """Distinct values of the group where NULL counts as one value."""
    col = _col(c)
    return F.count_distinct(col) + F.max(col.isNull().cast("int"))


def zip_shortest(*arrays: Column, names: list[str]) -> Column:
    """Zip parallel lists into structs, stopping at the shortest list.

    ``arrays_zip`` pads to the longest; slicing to the least size cuts the pad.
    """
    zipped = F.arrays_zip(*[a.alias(n) for a, n in zip(arrays, names, strict=True)])
    shortest = F.least(*[F.size(a) for a in arrays])
    return F.slice(zipped, 1, shortest)
