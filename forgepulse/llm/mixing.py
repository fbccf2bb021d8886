"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns each of its documents the same fractional copy count. Rounding these
independently would miss the target by many documents. Instead, probability mass, weighted by word
count, is randomly shifted between two documents until one count is an integer. This preserves both
expected values and their weighted sum. Each node of a reduction tree rounds a bounded group this
way and passes one fractional remainder to its parent.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm.columns import WORD, document_key, text_or_empty
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import add_row_numbers_by_range
from forgepulse.runtime import materialize, measure

FAN_IN = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each input row.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to sources by
    weight. Each target is capped at `max_copies` times its source's size, and the excess is
    redistributed to the other sources. `weights` is either a (source, weight) DataFrame, where
    missing sources get zero weight, or a sequence cycled over the sources in code-point order.

    Each source's sampled size is within half a document of its target. Sampling depends only on the
    rows and the seed, regardless of row order or ties in size. Null sources are treated as a single
    source and sort last. Rows with null text or no words get zero copies. Duplicates on id, source
    and text are all counted, and their copy counts differ by at most one. Empty input returns no
    rows, and other columns are ignored.
    """
    units = _plan_units(docs, weights, budget, max_copies, seed)
    rows = units.withColumn("position", explode(expr("sequence(0L, n - 1)")))
    return rows.select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _copies_per_row(),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to `plan_mix`, adding a 1-based `copy_number`."""
    sampled = _plan_units(docs, weights, budget, max_copies, seed).filter("total > 0")
    columns = named_columns(
        key=document_key(), origin=_source_join_key(), row=struct("*")
    )
    keyed = docs.drop("copy_number").select(*columns)
    join_keys = ["key", "origin"]
    even_units = sampled.filter("total % n = 0").selectExpr(
        *join_keys, "total DIV n AS copies"
    )
    uneven_units = sampled.filter("total % n > 0").select(*join_keys, "total", "n")
    selected = keyed.join(even_units, join_keys).select("row", "copies")
    if not uneven_units.isEmpty():
        # Hash the full row so the other columns decide which duplicates get an extra copy.
        # The tiebreaker spreads a large group of duplicates across partitions.
        row_hash = xxhash64(lit(seed), col("row").cast("string"))
        sort_columns = named_columns(lot=row_hash, tie=monotonically_increasing_id())
        rows = materialize(
            keyed.join(uneven_units, join_keys).select("*", *sort_columns)
        )
        rows = add_row_numbers_by_range(rows, join_keys, ["lot", "tie"])
        selected = selected.unionByName(
            rows.select("row", _copies_per_row()).filter("copies > 0")
        )
    return selected.select(
        "row.*", explode(sequence(lit(1), "copies")).alias("copy_number")
    )


def pivotal_round(
    sizes: Sequence[float], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all probabilities but the final pivot to 0 or 1, preserving the size-weighted sum."""
    rounded = list(probs)
    pivot = 0
    for i in range(1, len(rounded)):
        mass = sizes[pivot] * rounded[pivot]
        total = mass + sizes[i] * rounded[i]
        min_mass = max(0.0, total - sizes[i])
        max_mass = min(total, sizes[pivot])
        pivot_wins = draws[i] * (max_mass - min_mass) < mass - min_mass
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        if total >= sizes[winner]:
            rounded[winner], rounded[loser] = 1.0, min(
                1.0, (total - sizes[winner]) / sizes[loser]
            )
            pivot = loser
        else:
            rounded[winner], rounded[loser] = total / sizes[winner], 0.0
            pivot = winner
    return rounded


def _source_join_key() -> Column:
    """Return a null-safe join key for the source that sorts nulls last."""
    return struct(*named_columns(unnamed="source IS NULL", source="string(source)"))


def _copies_per_row() -> Column:
    """Return the share of a unit's `total` copies assigned to the row at `position`."""
    return expr("total DIV n + if(position < total % n, 1, 0)").alias("copies")


def _plan_units(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute `total` copies per sampling unit: a distinct (key, origin) representing `n` rows."""
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    rows = docs.select(
        *named_columns(key=document_key(), origin=_source_join_key(), size=size)
    )
    units = materialize(rows.groupBy(*rows.columns).agg(*named_columns(n="count(*)")))
    sources = units.groupBy("origin").agg(
        *named_columns(source_size="sum(size * n)", leaves=f"ceil(count(*) / {FAN_IN})")
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights)), budget, max_copies
    )

    rate = f"if(size = 0, 0, least(target / source_size, {max_copies}))"
    key_hash = xxhash64(lit(seed), "key")
    expected = f"(n * {rate})"
    columns = named_columns(
        whole=f"floor({expected})",
        chance=f"{expected} % 1",
        lot=key_hash,
        node=pmod(key_hash, "leaves"),
    )
    planned = salted_lookup(units, sources.drop("weight"), ["origin"]).select(
        "*", *columns
    )
    rounded = _round_in_tree(planned, measure(sources, most="max(leaves)").most or 1)
    # Round the remainder at the root to the nearest integer.
    return rounded.withColumn("total", expr("whole + if(chance >= 0.5, 1, 0)"))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        by_source = weights.groupBy(_source_join_key().alias("origin"))
        source_weights = by_source.agg(*named_columns(weight="double(sum(weight))"))
        return sources.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    weight_array = lit([float(weight) for weight in weights])
    weight = weight_array[(col("position") % len(weights)).cast("int")]
    numbered = add_row_numbers_by_range(sources, [], ["origin"])
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        totals = measure(
            sources,
            words=F.sum(
                col("source_size") * budget - when(is_capped, cap).otherwise(0)
            ),
            weight=F.sum(when(~is_capped, col("weight"))),
        )
        if not totals.weight or totals.words / totals.weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = totals.words / totals.weight


def _round_in_tree(units: DataFrame, num_nodes: int) -> DataFrame:
    """Round all but one `chance` per source. `num_nodes` is the leaf count of the widest tree."""
    is_fractional = expr("chance > 0 AND chance < 1")
    schema = units.schema.toNullable()
    rounded_dfs = []
    while True:
        units = materialize(
            units.groupBy("origin", "node").applyInArrow(_round_node, schema)
        )
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, rounded_dfs, units)
        rounded_dfs.append(units.filter(~is_fractional))
        parent_columns = {"node": expr(f"node DIV {FAN_IN}"), "lot": xxhash64("lot")}
        units = units.filter(is_fractional).withColumns(parent_columns)
        num_nodes = -(-num_nodes // FAN_IN)


def _round_node(units: pa.Table) -> pa.Table:
    """Round one tree node, pairing large documents first so the remainder tends to be small."""
    sizes = units["size"].to_numpy()
    probs = units["chance"].to_numpy().copy()
    hashes = units["lot"].to_numpy()
    order = np.lexsort([hashes, -sizes])
    order = order[probs[order] > 0]
    draws = hashes[order].astype(np.uint64) / 2.0**64
    probs[order] = pivotal_round(
        sizes[order].tolist(), probs[order].tolist(), draws.tolist()
    )
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
