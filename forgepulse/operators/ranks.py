"""Exact ranks, medians and time gaps, computed without sorting a whole group in one task.

Rows are first aggregated into value counts. Each group's distinct values are then split into
ordered ranges (*bands*): one window runs over the band totals, and another within each band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lag,
    lit,
    log2,
    signum,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.window import WindowSpec

from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.runtime import materialize

BANDS_PER_DOUBLING = 512


def _sum_before(column: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def magnitude_band(value: Column | str) -> Column:
    """Map a finite number to an order-preserving log-scale band that spans about 0.1% of its value."""
    # The smallest positive double is 2^-1074, so the shifted logarithm is always positive.
    unsigned_band = floor((log2(F.abs(value)) + 1075) * BANDS_PER_DOUBLING)
    return coalesce(signum(value).cast("bigint") * unsigned_band, lit(0))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before` (exclusive running sum) and `<col>_total` per group for each of `sum_cols`.

    Rows are ordered by `band` and then by `order_by`. Keys and bands must not be null.
    """
    banded = df.withColumn("_band", band)
    group_window = Window.partitionBy(*keys)
    band_sums = banded.groupBy(*keys, "_band").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = band_sums.select(
        *keys,
        "_band",
        *[
            _sum_before(name, group_window.orderBy("_band")).alias(f"{name}_before")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(*order_by)
    running_sums = {
        f"{name}_before": col(f"{name}_before") + _sum_before(name, band_window)
        for name in sum_cols
    }
    return (
        banded.join(offsets, [*keys, "_band"]).withColumns(running_sums).drop("_band")
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], band: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    counted = add_running_totals(
        df.withColumn("_rows", lit(1)), keys, band, order_by, ["_rows"]
    )
    renames = {"_rows_before": "position", "_rows_total": "group_size"}
    return counted.drop("_rows").withColumnsRenamed(renames)


def add_row_numbers_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `add_row_numbers` with range partitions as bands, for orderings with no natural bands.

    Partition bounds come from sampling, so the rows are materialized before they are read twice.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return add_row_numbers(
        materialize(partitioned), keys, col("_range"), order_by
    ).drop("_range")


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct non-null value, with `n`, `n_before` and `n_total`.

    These count the group's rows with an equal value, a smaller value and any non-null value,
    respectively. Rows are weighted by the SQL expression `weight`.
    """
    non_null = df.filter(col(value).isNotNull())
    histogram = non_null.groupBy(*keys, value).agg(*named_columns(n=f"sum({weight})"))
    return add_running_totals(histogram, keys, magnitude_band(value), [value], ["n"])


def contains_median(count_before: str, count: str, total: str) -> Column:
    """Check whether a run of `count` equal values at offset `count_before` covers a median position."""
    return expr(
        f"2 * {count_before} <= {total} AND 2 * ({count_before} + {count}) >= {total}"
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Compute the exact `median` of each group that has at least one non-null value."""
    ranked = compute_value_ranks(df, keys, value, weight)
    median_rows = ranked.filter(contains_median("n_before", "n", "n_total"))
    return median_rows.groupBy(*keys).agg(avg(value).alias("median"))


def rank_amounts(
    df: DataFrame, keys: Sequence[str], amount: Column | str, **aggregates: Column | str
) -> DataFrame:
    """Return one row per group and distinct non-negative integer `amount`, ranked largest first.

    `n` counts the rows with that amount. `n_above` and `amount_above` are the count and sum of the
    larger amounts, and `n_total` and `amount_total` cover the whole group. Banding is unnecessary:
    amounts that sum to S have at most sqrt(2S) + 1 distinct values, so a billion commits leave
    under 45,000 rows to rank.
    """
    histogram = df.groupBy(*keys, *named_columns(amount=amount)).agg(
        *named_columns(n="count(*)", **aggregates)
    )
    group_window = Window.partitionBy(*keys)
    descending_window = group_window.orderBy(desc("amount"))
    subtotal = expr("amount * n")
    return histogram.select(
        "*",
        *named_columns(
            n_above=_sum_before("n", descending_window),
            amount_above=_sum_before(subtotal, descending_window),
            n_total=F.sum("n").over(group_window),
            amount_total=F.sum(subtotal).over(group_window),
        ),
    )


def top_k_share(k: int) -> Column:
    """Aggregate `rank_amounts` output into the top `k` rows' share of the total; null if it is zero."""
    num_in_top_k = f"greatest(0, least(n, {k} - n_above))"
    return expr(
        f"try_divide(sum(double(amount) * {num_in_top_k}), sum(double(amount) * n))"
    )


def compute_time_gaps(df: DataFrame, keys: Sequence[str], timestamp: str) -> DataFrame:
    """Return the microseconds between consecutive timestamps per group, as `gap` and its count `n`."""
    timestamp_counts = df.groupBy(
        *keys,
        *named_columns(
            band=times.period_number(timestamp, times.HOUR), at=unix_micros(timestamp)
        ),
    ).agg(*named_columns(copies="count(*)"))
    band_window = Window.partitionBy(*keys, "band").orderBy("at")
    within_band_gaps = timestamp_counts.select(
        *keys,
        *named_columns(step=col("at") - lag("at").over(band_window), ties="copies - 1"),
    ).selectExpr(*keys, "stack(2, step, 1L, 0L, ties) AS (gap, n)")
    band_bounds = timestamp_counts.groupBy(*keys, "band").agg(
        *named_columns(opens="min(at)", closes="max(at)")
    )
    previous_band_end = lag("closes").over(Window.partitionBy(*keys).orderBy("band"))
    cross_band_gaps = band_bounds.select(
        *keys, *named_columns(gap=col("opens") - previous_band_end, n="1L")
    )
    return within_band_gaps.unionByName(cross_band_gaps).filter(
        "gap IS NOT NULL AND n > 0"
    )
