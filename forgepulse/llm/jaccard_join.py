"""Group near-duplicate documents by the Jaccard similarity of their word n-grams, with no false negatives.

1. Shingles are counted over the corpus and ordered from rare to frequent. Documents with too many
   unique shingles cannot match and are pruned. Identical sets are deduplicated.
2. Similar sets share a shingle in their prefixes. Each such shingle has an *owner*, the smallest
   set with it in its prefix, and a set is added to the candidate *bucket* of each of these owners.
3. Buckets are split into bounded *chunks* (the `piece` column), and each chunk is self-joined
   using a prefix tree.
4. By now, most of a multi-chunk bucket is one connected component, through its owner. Only the
   members outside that component are joined against all of the bucket's chunks.

Shingles are compared by 56-bit hashes.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.blocks import DocumentBlocks, Fingerprints, GlobalCounts
from forgepulse.llm.columns import document_key
from forgepulse.llm.prefix_tree import DisjointSets, PrefixTree
from forgepulse.operators.graph import connected_components
from forgepulse.operators.lookup import bloom_might_contain, salted_lookup
from forgepulse.runtime import materialize

HASH_BITS = 56
PIECE_SETS = 128
SHINGLES_PER_CHUNK = 1 << 20

_KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"
_PROFILE_SCHEMA = (
    f"key {_KEY_TYPE}, n_shingles bigint, digest binary, shared array<bigint>"
)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `group_size` for each input row.

    A document's shingle set holds its distinct `width`-word n-grams, with A-Z lower-cased; a
    shorter document yields one shingle. Sets match at a Jaccard similarity of `threshold` or more,
    and `component_id` is the smallest id in the resulting connected component.

    A null text, or one without words, matches nothing. Duplicate rows match like any other copies.
    Null ids sort last. Texts are never truncated. Empty input returns no rows, and other columns
    are ignored.
    """
    columns = named_columns(
        doc_id="key.doc_id", n_shingles="n_shingles", component_id="first.doc_id"
    )
    return _assign_groups(docs, width, threshold).select(*columns, "group_size")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated. This happens before the join, so the join has
    no hot key and reuses the existing partitioning of the texts.
    """
    canonical_keys = (
        _assign_groups(docs, width, threshold)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    # A materialized key has nullable fields. Leaving this cast to the join would add a shuffle.
    keyed_docs = docs.select(
        *named_columns(key=document_key().cast(_KEY_TYPE), row=struct("*"))
    )
    return (
        keyed_docs.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")
    )


def count_links(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Return each input row's `doc_id` and `n_links`, the number of other rows it matches.

    Rows match as in `find_near_duplicate_groups`. Identical sets are compared once, but distinct
    sets are compared pairwise, so cost is quadratic in a group's number of distinct sets.
    """
    profiles, sets, exact_threshold = _build_distinct_sets(docs, width, threshold)
    both_directions = (
        "inline(array(struct(a AS set_id, n_b AS n), struct(b AS set_id, n_a AS n)))"
    )
    neighbors = (
        _find_similar_pairs(sets, exact_threshold)
        .selectExpr(both_directions)
        .groupBy("set_id")
    )
    link_counts = sets.join(
        neighbors.agg(*named_columns(others="sum(n)")), "set_id", "left"
    )
    link_counts = link_counts.select(
        "digest", *named_columns(n_links="n - 1 + coalesce(others, 0)")
    )
    candidates = profiles.filter("digest IS NOT NULL").select("key", "digest")
    candidate_counts = salted_lookup(candidates, link_counts, ["digest"]).select(
        "key.doc_id", "n_links"
    )
    singletons = profiles.filter("digest IS NULL").selectExpr(
        "key.doc_id", "0L AS n_links"
    )
    return candidate_counts.unionByName(singletons)


def _build_distinct_sets(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return the per-row profiles, the distinct candidate sets, and the threshold as a fraction."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    blocks = DocumentBlocks.of(docs)
    shingle_counts = blocks.tally(partial(_count_shingles, width=width))
    profile_fn = partial(_build_profiles, width=width, share=exact_threshold)
    profiles = materialize(blocks.receive(shingle_counts, profile_fn, _PROFILE_SCHEMA))

    candidates = profiles.filter("digest IS NOT NULL")
    aggs = named_columns(
        size="min(n_shingles)", shared="first(shared)", first="min(key)", n="count(*)"
    )
    sets = candidates.groupBy("digest").agg(*aggs)
    sets = materialize(sets.withColumn("set_id", monotonically_increasing_id()))
    return profiles, sets, exact_threshold


def _assign_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its group's `first` key and `group_size`."""
    profiles, sets, exact_threshold = _build_distinct_sets(docs, width, threshold)
    candidates = profiles.filter("digest IS NOT NULL")
    labelled = sets.drop("shared").join(
        _find_components(sets, exact_threshold), "set_id"
    )
    labelled = materialize(labelled.select("digest", "component", "first", "n"))
    groups = labelled.groupBy("component").agg(
        *named_columns(first="min(first)", group_size="sum(n)")
    )
    groups_by_digest = salted_lookup(
        labelled.select("digest", "component"), groups, ["component"]
    )
    grouped_docs = salted_lookup(
        candidates.drop("shared"), groups_by_digest, ["digest"]
    )
    singletons = profiles.filter("digest IS NULL").select(
        "*", *named_columns(first="key", group_size="1L")
    )
    columns = ["key", "n_shingles", "first", "group_size"]
    return grouped_docs.select(columns).unionByName(singletons.select(columns))


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs, sorted by hash."""
    words = arrays.tokenize_lowercase(texts)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = arrays.lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[arrays.concat_ranges(starts, words.counts)] = arrays.hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(width):
        hashes = hashes * arrays.ODD_MULTIPLIER + padded[offset : offset + len(hashes)]

    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    hashes = arrays.splitmix64(hashes[arrays.concat_ranges(starts, shingle_counts)])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = arrays.segment_ids(shingle_counts)[order]
    is_run_start = arrays.run_start_mask(hashes, rows)
    return hashes[is_run_start], rows[is_run_start]


def _count_shingles(texts: pa.Array, width: int) -> Fingerprints:
    hashes, _ = _build_shingle_sets(texts, width)
    run_starts = np.flatnonzero(arrays.run_start_mask(hashes))
    return Fingerprints(hashes[run_starts], np.diff(run_starts, append=len(hashes)))


def _build_profiles(
    docs: pa.RecordBatch, answers: pa.Table, width: int, share: Fraction
) -> pa.Table:
    """Return each set's size and, for match candidates, its `digest` and sorted `shared` shingles.

    `answers` holds the global shingle counts, and `share` is the Jaccard threshold. A shingle's
    frequency level is stored in its high bits, so numeric order is the global order.
    """
    hashes, rows = _build_shingle_sets(docs["text"], width)
    levels = GlobalCounts.read(answers).levels[
        np.cumsum(arrays.run_start_mask(hashes)) - 1
    ]
    sizes = np.bincount(rows, minlength=len(docs))
    num_shared = np.bincount(rows[levels > 0], minlength=len(docs))
    is_candidate = (sizes > 0) & (
        num_shared * share.denominator >= sizes * share.numerator
    )

    shingle_mask = is_candidate[rows]
    shingles = (hashes[shingle_mask] >> (64 - HASH_BITS)).astype(np.int64)
    shingles |= levels[shingle_mask].astype(np.int64) << HASH_BITS
    shingles = shingles[np.lexsort([shingles, rows[shingle_mask]])]
    digests = [
        blake2b(shingles[start:end], digest_size=16).digest() if start < end else None
        for start, end in pairwise(
            arrays.lengths_to_offsets(sizes * is_candidate).tolist()
        )
    ]
    shared = shingles[shingles >> HASH_BITS > 0]
    return pa.table(
        {
            "key": pa.StructArray.from_arrays(
                docs["key"].flatten(), docs["key"].type.names
            ),
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(num_shared * is_candidate), shared
            ),
        }
    )


def _find_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the connected `component` of each `set_id` at the Jaccard threshold `share`."""
    members = materialize(_build_candidate_buckets(sets, share))
    chunk_counts = members.groupBy("owner").agg(_num_chunks().alias("pieces"))
    members = materialize(salted_lookup(members, chunk_counts, ["owner"]))
    chunk_ids = when(expr("set_id = owner"), _all_chunks("pieces")).otherwise(
        _assigned_chunk("pieces")
    )
    role_cols = named_columns(
        turn="0L", component="set_id", stored="true", probing="true"
    )
    assignments = members.select(
        "owner", "set_id", explode(chunk_ids).alias("piece"), *role_cols
    )
    edges = _join_chunks(members, assignments, sets, share)
    initial_components = connected_components(
        sets.selectExpr("set_id AS vertex"), edges
    )
    initial_components = initial_components.withColumnRenamed("vertex", "set_id")

    multi_chunk_members = members.filter("pieces > 1")
    labelled = multi_chunk_members.join(initial_components, "set_id")
    unmerged = materialize(_members_outside_largest_component(labelled))
    if unmerged.isEmpty():
        return initial_components
    edges = _join_chunks(
        multi_chunk_members, _assign_cross_chunk_probes(labelled, unmerged), sets, share
    )
    contracted = initial_components.withColumnRenamed("component", "vertex")
    merged = connected_components(contracted.select("vertex").distinct(), edges)
    return salted_lookup(contracted, merged, ["vertex"]).drop("vertex")


def _build_candidate_buckets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return distinct (owner, set_id, size) rows such that any two similar sets share an owner.

    Consider the first shingle that two similar sets share. In both sets, the shingles `remaining`
    from that position must cover the minimum overlap for their sizes. The smaller set therefore
    qualifies as that shingle's owner, and both pass the filter against an owner that is no larger.
    """
    p, q = share.numerator, share.denominator
    prefix = f"slice(shared, 1, int(size(shared) - (size * {p} + {q - 1}) DIV {q} + 1))"
    prefix_shingles = sets.selectExpr(
        "set_id",
        "size",
        "size(shared) AS n",
        f"posexplode({prefix}) AS (position, shingle)",
    ).selectExpr("shingle", "set_id", "size", "bigint(n - position) AS remaining")
    eligible = (
        f"CASE WHEN remaining * {p + q} >= 2 * size * {p} THEN struct(size, set_id) END"
    )
    owners = prefix_shingles.groupBy("shingle").agg(
        *named_columns(owner=f"min({eligible})", n="count(*)")
    )
    owners = owners.filter("n > 1 AND owner IS NOT NULL").drop("n")
    return (
        salted_lookup(prefix_shingles, owners, ["shingle"], how="inner")
        .filter(f"remaining * {p + q} >= (size + owner.size) * {p}")
        .selectExpr("owner.set_id AS owner", "set_id", "size")
        .distinct()
    )


def _num_chunks() -> Column:
    return expr(
        f"ceil(greatest(count(*) / {PIECE_SETS}, sum(size) / {SHINGLES_PER_CHUNK}))"
    )


def _assigned_chunk(count: str) -> Column:
    return expr(f"array(pmod(xxhash64(set_id), {count}))")


def _all_chunks(count: str) -> Column:
    return expr(f"sequence(0L, {count} - 1)")


def _members_outside_largest_component(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's largest component."""
    sizes = members.groupBy("owner", "component").count()
    largest = sizes.groupBy("owner").agg(
        *named_columns(largest="max(struct(count, component)).component")
    )
    return salted_lookup(members, largest, ["owner"]).filter("component <> largest")


def _assign_cross_chunk_probes(members: DataFrame, unmerged: DataFrame) -> DataFrame:
    """Assign `unmerged` members to probe every chunk of their bucket, in bounded batches (`turn`)."""
    batch_counts = unmerged.groupBy("owner").agg(_num_chunks().alias("turns"))

    def assign(
        df: DataFrame, chunk_ids: Column, batch_ids: Column, stored: bool
    ) -> DataFrame:
        role_cols = named_columns(stored=lit(stored), probing=lit(not stored))
        return (
            salted_lookup(df, batch_counts, ["owner"], how="inner")
            .withColumn("piece", explode(chunk_ids))
            .withColumn("turn", explode(batch_ids))
            .select("owner", "set_id", "piece", "turn", "component", *role_cols)
        )

    build_side = assign(
        members, _assigned_chunk("pieces"), _all_chunks("turns"), stored=True
    )
    return build_side.unionByName(
        assign(unmerged, _all_chunks("pieces"), _assigned_chunk("turns"), stored=False)
    )


def _join_chunks(
    members: DataFrame, assignments: DataFrame, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Return edges (a, b) from each component to the smallest one connected to it within a chunk."""

    def find_edges(chunk: pa.Table) -> pa.Table:
        # Process the owner first: most members match it, and then skip comparing with each other.
        chunk = chunk.take(
            np.argsort(chunk["set_id"].to_numpy() != chunk["owner"].to_numpy())
        )
        components, sizes, stored, probing = (
            chunk[name].to_numpy()
            for name in ("component", "size", "stored", "probing")
        )
        masks = _to_bit_masks(chunk["shared"].combine_chunks())
        union_find = DisjointSets(components.tolist())
        tree = PrefixTree(share, union_find)
        for member in np.argsort(~stored, kind="stable").tolist():
            if probing[member]:
                tree.link(member, masks[member], int(sizes[member]))
            if stored[member]:
                tree.insert(member, masks[member], int(sizes[member]))
        roots = [union_find.find(member) for member in range(len(chunk))]
        min_component = components.copy()
        np.minimum.at(min_component, roots, components)
        edges = pa.table({"a": components, "b": min_component[roots]})
        return edges.filter(components != min_component[roots])

    member_sets = sets.filter(bloom_might_contain(col("set_id"), members)).select(
        "set_id", "size", "shared"
    )
    chunk_rows = assignments.join(member_sets, "set_id")
    return chunk_rows.groupBy("owner", "piece", "turn").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _find_similar_pairs(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return each pair of similar sets once, as a < b, with their row counts `n_a` and `n_b`."""

    def find_pairs(chunk: pa.Table) -> pa.Table:
        ids, row_counts, sizes, stored, probing = (
            chunk[name].to_numpy()
            for name in ("set_id", "n", "size", "stored", "probing")
        )
        masks = _to_bit_masks(chunk["shared"].combine_chunks())
        tree = PrefixTree(share, DisjointSets(range(len(chunk))))
        pairs = []
        for member in np.argsort(~stored, kind="stable").tolist():
            entry = (member, masks[member], int(sizes[member]))
            if probing[member]:
                pairs += [(member, other) for other in tree.matches(*entry)]
            if stored[member]:
                tree.insert(*entry)
        endpoints = np.array(pairs, np.int64).reshape(-1, 2).T
        a, b = np.where(
            ids[endpoints[0]] < ids[endpoints[1]], endpoints, endpoints[::-1]
        )
        return pa.table(
            {"a": ids[a], "b": ids[b], "n_a": row_counts[a], "n_b": row_counts[b]}
        )

    members = materialize(_build_candidate_buckets(sets, share))
    chunk_counts = members.groupBy("owner").agg(_num_chunks().alias("pieces"))
    chunk_cols = named_columns(
        own=_assigned_chunk("pieces")[0], other=explode(_all_chunks("pieces"))
    )
    chunk_pairs = salted_lookup(members, chunk_counts, ["owner"]).select(
        "owner", "set_id", *chunk_cols
    )
    role_cols = named_columns(
        piece="least(own, other)",
        turn="greatest(own, other)",
        stored="own <= other",
        probing="own >= other",
    )
    chunk_rows = chunk_pairs.select("owner", "set_id", *role_cols).join(
        sets.drop("digest", "first"), "set_id"
    )
    schema = "a bigint, b bigint, n_a bigint, n_b bigint"
    return (
        chunk_rows.groupBy("owner", "piece", "turn")
        .applyInArrow(find_pairs, schema)
        .distinct()
    )


def _to_bit_masks(sets: pa.ListArray) -> list[int]:
    """Encode sorted, non-empty sets as bit masks over the dense ranks of their elements."""
    ranks = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    masks = []
    for start, end in pairwise(sets.offsets.to_pylist()):
        bits = np.zeros(ranks[end - 1] + 1, bool)
        bits[ranks[start:end]] = True
        masks.append(int.from_bytes(np.packbits(bits, bitorder="little"), "little"))
    return masks
