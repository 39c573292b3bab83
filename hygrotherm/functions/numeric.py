"""Exact averaging and rounding.

A double average depends on summation order, so ties at x.xx5 would round
differently from run to run.  Averages are instead computed exactly: each
value is rounded to 6 decimals as a decimal, summed, divided with enough scale
and rounded half away from zero.  Sums and counts are ordinary Spark
aggregates, so partial (map-side) aggregation and streaming state work
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_BELOW = 1000.0
EXACT_BELOW = 1e22
EXACT_TYPE = "decimal(28,6)"


def finite(value: Column) -> Column:
    """``value``, or NULL where it is infinite or not a number."""
    return F.when(F.abs(value) < float("inf"), value)


# The parts that exact_sums returns, in order.
SUM_PARTS = ("micros", "total", "large", "count")


def exact_sums(value: Column) -> tuple[Column, Column, Column, Column]:
    """Aggregates from which :func:`average_of_sums` makes the average, one for each of ``SUM_PARTS``.

    Values below 1000 that clearly round to one millionth, as sensors send them, are summed as whole
    millionths; the others as decimals, and huge ones as doubles.  The count is that of all.
    Sums of such sums, taken over parts of a group, give the average of the whole group.
    """
    value = finite(value)
    size = F.abs(value)
    micros = value * 1e6
    # Near a tie the product's own rounding could decide; the decimal type reads the value's digits instead.
    plain = (size < WHOLE_BELOW) & (F.abs(micros - F.rint(micros)) < 0.4)
    return (
        F.sum(F.when(plain, F.rint(micros).cast("bigint"))),
        F.sum(F.when(~plain & (size < EXACT_BELOW), value).cast(EXACT_TYPE)),
        F.sum(F.when(size >= EXACT_BELOW, value)),
        F.count(value),
    )


def average_of_sums(micros: Column, total: Column, large: Column, count: Column) -> Column:
    """The average that :func:`exact_average` describes, from the sums of :func:`exact_sums`."""
    # Half of a hundredth is added to the size before the division cuts off the rest.
    hundredths = F.call_function("div", F.abs(micros) * 2 + count * 10_000, count * 20_000)
    plain = F.when(micros < 0, -hundredths).otherwise(hundredths) / F.lit(100.0)
    # Whole part and remainder are divided apart, so the remainder keeps 18 fraction digits.
    number = count.cast("decimal(20,0)")
    millionth = F.lit("0.000001").cast("decimal(7,6)")
    total_of_all = F.coalesce(total, F.lit(0)) + F.coalesce(micros, F.lit(0)).cast("decimal(20,0)") * millionth
    rest = total_of_all % number
    exact = ((total_of_all - rest) / number + F.round(rest / number, 2)).cast("double")
    return (
        F.when(count == 0, None)
        .when(total.isNull() & large.isNull(), plain)
        .when(large.isNull(), exact)
        .otherwise((total_of_all.cast("double") + large) / count)
    )


def exact_average(value: Column) -> Column:
    """Aggregate: mean of all finite values, rounded half away from zero to 2 decimals, as a double.

    NULL when there is none.  Values of 1e22 and more, whose neighbours among
    doubles lie over a million apart, are summed as doubles.
    """
    return average_of_sums(*exact_sums(value))
