"""Column expressions that process large array columns in linear or near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in log n doubling steps."""

    def step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_power = F.log2(F.size(array) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), array, step)

    return let(values, scan)


def between(
    spans: Column, size: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Return the n + 1 segments around n sorted, disjoint spans via ``extract(position, length)``.

    Positions are 1-based, as ``substr`` and ``slice`` expect.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(size))
    return F.zip_with(starts, ends, lambda start, end: extract(start + 1, end - start))
