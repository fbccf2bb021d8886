"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With items sorted by ascending frequency, two similar sets must share an item in their prefixes.
Only the prefixes are joined, so high-frequency items rarely become join keys. Identical sets are
deduplicated before comparison. Sets stay as one row per item, so no task holds a large set.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import add_row_numbers
from forgepulse.runtime import materialize

# Approximate number of rows per block when splitting groups for pairwise joins.
BLOCK_SIZE = 1000
_HASH_BLOCK_EXPR = "pmod(xxhash64({}), blocks) AS block"
_EXPLODE_BLOCKS_EXPR = "explode(sequence(0L, blocks - 1)) AS block"

# Number of hash bands used to rank items of equal frequency within a set.
BANDS_PER_FREQUENCY = 256


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `members` has rows of (set_id, item). The result has set_a < set_b, num_shared and jaccard.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members.distinct())
    sets = materialize(_group_identical_sets(members, min_size))
    canonical_sets = sets.filter("set_id = original")
    items = materialize(
        _order_items_by_frequency(members, canonical_sets.select("set_id"))
    )
    similar_pairs = _verify_candidate_pairs(
        materialize(_generate_candidate_pairs(items, threshold)), items, threshold
    )
    identical_pairs = canonical_sets.filter("copies > 1").select(
        *named_columns(small="set_id", large="set_id", num_shared="size", jaccard="1D")
    )
    return _expand_duplicate_pairs(similar_pairs.unionByName(identical_pairs), sets)


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's size, count of identical sets (`copies`) and canonical ID (`original`)."""
    # Fingerprint each set by its size and two independent 64-bit hashes.
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    hash_exprs = {f"hash_{seed}": f"bit_xor(xxhash64({seed}, item))" for seed in (1, 2)}
    sets = members.groupBy("set_id").agg(*named_columns(size="count(*)", **hash_exprs))
    sets = sets.filter(col("size") >= min_size)
    set_groups = sets.groupBy(*fingerprint_cols).agg(
        *named_columns(original="min(set_id)", copies="count(*)")
    )
    return salted_lookup(
        sets, set_groups, fingerprint_cols, spread_by=["set_id"], how="inner"
    ).drop(*hash_exprs)


def _order_items_by_frequency(members: DataFrame, set_ids: DataFrame) -> DataFrame:
    """Return the items found in multiple sets, with the suffix length (`remaining`) at each item."""
    filtered_members = salted_lookup(
        members, set_ids, ["set_id"], spread_by=["item"], how="inner"
    )
    frequencies = filtered_members.groupBy("item").agg(
        *named_columns(frequency="count(*)")
    )
    with_frequency = salted_lookup(
        filtered_members, frequencies, ["item"], spread_by=["set_id"], how="inner"
    )
    band = expr(
        f"frequency * {BANDS_PER_FREQUENCY} + pmod(hash(item), {BANDS_PER_FREQUENCY})"
    )
    return (
        add_row_numbers(materialize(with_frequency), ["set_id"], band, ["item"])
        .filter("frequency > 1")
        .select(
            "set_id",
            "item",
            *named_columns(size="group_size", remaining="group_size - position"),
        )
    )


def _meets_threshold_sql(shared: str, size_sum: str, threshold: Fraction) -> str:
    """Build the predicate `shared / (size_sum - shared) >= threshold` using integer arithmetic."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"{numerator + denominator} * ({shared}) >= {numerator} * ({size_sum})"


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs whose first shared item is early enough in both sets to reach the threshold."""
    small_prefixes = items.filter(
        _meets_threshold_sql("remaining", "2 * size", threshold)
    ).select(
        "item",
        *named_columns(small="set_id", small_size="size", small_rest="remaining"),
    )
    large_prefixes = items.filter(
        _meets_threshold_sql("remaining", "size + remaining", threshold)
    ).select(
        "item",
        *named_columns(large="set_id", large_size="size", large_rest="remaining"),
    )
    block_counts = small_prefixes.groupBy("item").agg(
        *named_columns(blocks=f"ceil(count(*) / {BLOCK_SIZE})")
    )
    salted_small, replicated_large = (
        salted_lookup(prefixes, block_counts, ["item"], how="inner").selectExpr(
            "*", block_expr
        )
        for prefixes, block_expr in (
            (small_prefixes, _HASH_BLOCK_EXPR.format("small")),
            (large_prefixes, _EXPLODE_BLOCKS_EXPR),
        )
    )
    return (
        salted_small.join(replicated_large.hint("merge"), ["item", "block"])
        .filter("(small_size, small) < (large_size, large)")
        .filter(
            _meets_threshold_sql(
                "least(small_rest, large_rest)", "small_size + large_size", threshold
            )
        )
        .selectExpr("small", "large", "small_size + large_size AS size_sum")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    small_items = items.selectExpr("set_id AS small", "item")
    candidate_items = salted_lookup(
        small_items, candidates, ["small"], spread_by=["item"], how="inner"
    )
    return (
        candidate_items.join(
            items.selectExpr("set_id AS large", "item"), ["large", "item"], "left_semi"
        )
        .groupBy("small", "large", "size_sum")
        .agg(*named_columns(num_shared="count(*)"))
        .filter(_meets_threshold_sql("num_shared", "size_sum", threshold))
        .withColumn("jaccard", expr("num_shared / (size_sum - num_shared)"))
        .drop("size_sum")
    )


def _expand_duplicate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to all their duplicates, joining in blocks to limit skew."""
    sets = sets.selectExpr(
        "set_id", "original", f"ceil(copies / {BLOCK_SIZE}) AS blocks"
    )
    for side in ("small", "large"):
        blocks = sets.filter("set_id = original").selectExpr(
            f"original AS {side}", _EXPLODE_BLOCKS_EXPR
        )
        copies = sets.selectExpr(
            f"original AS {side}",
            _HASH_BLOCK_EXPR.format("set_id"),
            f"set_id AS {side}_id",
        )
        pairs = (
            pairs.join(blocks, side)
            .join(copies.hint("merge"), [side, "block"])
            .drop("block")
        )
    return pairs.filter("small <> large OR small_id < large_id").select(
        *named_columns(
            set_a="least(small_id, large_id)", set_b="greatest(small_id, large_id)"
        ),
        "num_shared",
        "jaccard",
    )
