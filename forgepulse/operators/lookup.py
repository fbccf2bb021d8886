"""Lookup joins and Bloom filters that handle key skew and minimize shuffled data."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    conv,
    desc,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    try_element_at,
    xxhash64,
)

from forgepulse.functions.columns import named_columns
from forgepulse.runtime import measure
from forgepulse.sources import buckets

# Target number of request rows per salt value for a hot key.
REQUESTS_PER_SALT = 100
MAX_SALTS = 4096

# Maximum number of salted keys. Any key beyond the limit has under 1 / MAX_HOT_KEYS of all requests.
MAX_HOT_KEYS = 256

# Number of Spark bitmaps per Bloom filter (256 KiB in total).
FILTER_BITMAPS = 64
BITMAP_BITS = 32_768

# Number of distinct values at which the false positive rate reaches about 1/8.
FILTER_CAPACITY = FILTER_BITMAPS * BITMAP_BITS // 8


def salted_lookup(
    requests: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    how: str = "left",
    salts: Column | None = None,
) -> DataFrame:
    """Join `requests` to `table` (left, inner, semi or anti), salting hot keys to avoid skew.

    Key frequencies are counted first. Requests with a hot key are salted by hashing `spread_by`
    (all columns by default), and the matching `table` rows are replicated once per salt. All other
    rows are shuffled once, as in a plain join. The keys of `requests` are read twice, so
    materialize it if it is expensive to compute. Alternatively, joins on the same keys can share
    one count by passing `salts` from `compute_salt_counts`.
    """
    num_salts = _salt_counts_from_requests(requests, keys) if salts is None else salts
    salt = pmod(xxhash64(*(spread_by or requests.columns)), num_salts)
    replicated = table.withColumn("_salt", num_salts)
    replicated = replicated.withColumn(
        "_salt", expr("explode(sequence(0L, _salt - 1))")
    )
    # Force a sort-merge join; Spark would otherwise decide to broadcast from compressed file sizes.
    joined = requests.withColumn("_salt", salt).join(
        replicated.hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def compute_salt_counts(key_counts: DataFrame, key: str) -> Column:
    """Return the number of salts for `key`, given each key's count in `demand`. Runs eagerly."""
    hot_keys = _select_hot_keys(
        key_counts.select(xxhash64(key).alias("key"), "demand")
    ).collect()
    salts = dict(reversed(hot_keys))
    map_entries = ", ".join(
        f"{key_hash}L, {count}L" for key_hash, count in salts.items()
    )
    return expr(
        f"coalesce(try_element_at(map({map_entries or '0L, 1L'}), xxhash64({key})), 1L)"
    )


def bucketed_lookup(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join the stored table `requests` to a bucketed `table` without shuffling the latter.

    Rows with hot keys, if any, are the exception: they are split off and joined with salting.
    """
    key_counts = requests.groupBy(col(key).alias("key")).agg(
        *named_columns(demand="count(*)")
    )
    hot_keys = [row.key for row in _select_hot_keys(key_counts.dropna()).collect()]
    is_hot = col(key).isin(hot_keys)
    unskewed_requests = buckets.repartition_like(
        requests.filter(~is_hot.eqNullSafe(True)), table, key
    )
    joined = unskewed_requests.join(table, key, "left")
    if not hot_keys:
        return joined
    return joined.unionByName(
        salted_lookup(requests.filter(is_hot), table.filter(is_hot), [key])
    )


def _select_hot_keys(key_counts: DataFrame) -> DataFrame:
    hot_keys = key_counts.filter(f"demand > {REQUESTS_PER_SALT}").orderBy(
        desc("demand"), "key"
    )
    salts = f"least(ceil(demand / {REQUESTS_PER_SALT}), {MAX_SALTS})"
    return hot_keys.limit(MAX_HOT_KEYS).select("key", *named_columns(salts=salts))


def _salt_counts_from_requests(requests: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = xxhash64(*keys)
    key_counts = requests.groupBy(key_hash.alias("key")).agg(
        *named_columns(demand="count(*)")
    )
    salt_map = _select_hot_keys(key_counts).selectExpr(
        "map_from_entries(collect_list(struct(key, salts)))"
    )
    return coalesce(try_element_at(salt_map.scalar(), key_hash), lit(1))


def fits_bloom_filter(rows: DataFrame, key: str) -> bool:
    """Check whether `key` has low enough cardinality for a selective Bloom filter. Runs eagerly."""
    return measure(rows, keys=approx_count_distinct(key)).keys <= FILTER_CAPACITY


def bloom_might_contain(
    value: Column, rows: DataFrame, *extra_values: Column
) -> Column:
    """Return a Bloom filter predicate for whether `value` occurs in `rows`, with no false negatives.

    The filter has a fixed size, so it can prefilter a scan before a join however large `rows` is.
    Beyond a million distinct values, most rows pass as false positives. Each of `extra_values`
    must also match, using separate bitmaps that are built in the same pass.
    """

    def hash_to_position(index: int, column: Column) -> Column:
        hashed = xxhash64(column)
        bitmap_index = (
            pmod(shiftright(hashed, 32), lit(FILTER_BITMAPS)) + index * FILTER_BITMAPS
        )
        return struct(
            *named_columns(number=bitmap_index, bit=pmod(hashed, lit(BITMAP_BITS)))
        )

    positions = [
        hash_to_position(index, column)
        for index, column in enumerate([value, *extra_values])
    ]
    by_bitmap = rows.select(inline(array(*positions))).groupBy("number")
    bitmaps = by_bitmap.agg(*named_columns(bits="bitmap_construct_agg(bit)"))
    bitmaps = bitmaps.selectExpr(
        "map_from_entries(collect_list(struct(number, bits)))"
    ).scalar()

    def is_bit_set(position: Column) -> Column:
        byte = substring(
            try_element_at(bitmaps, position.number), shiftright(position.bit, 3) + 1, 1
        )
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), position.bit % 8) == 1

    return reduce(and_, map(is_bit_set, positions))
