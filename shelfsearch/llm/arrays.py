"""Array expressions that run in near-linear time, even on very long per-document arrays."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes, doubling the stride on each pass.

    ``combine`` may be any associative operation with 0 as its identity.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values, scan)


def filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` occurs more than once. Sorting the items must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def gather_with_predecessors(indices: Column) -> Column:
            selected_indices = F.array_union(
                indices, F.transform(indices, lambda i: i - 1)
            )
            return F.transform(selected_indices, lambda i: sorted_items[i])

        all_indices = F.sequence(F.lit(0), F.size(sorted_items))
        dup_indices = F.filter(
            all_indices,
            lambda i: key(F.get(sorted_items, i)) == key(F.get(sorted_items, i - 1)),
        )
        return let(dup_indices, gather_with_predecessors)

    return let(F.sort_array(items), find_adjacent_duplicates)
