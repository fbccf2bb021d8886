"""Score documents with a maximum-entropy language model that is trained on the corpus itself.

Tokens are words with A-Z lower-cased, plus one end token per document. All tokens are counted
exactly, and each gets a unique integer *symbol*, used both as a prediction target and as context.
The most frequent tokens each occupy a cell of the model's square class grid. The rest are grouped
into branches by suffix, with add-one priors, and each branch reserves one symbol for
out-of-vocabulary (OOV) words.

Texts are scanned twice, and their symbols are materialized once. Tasks hold the counts and symbols
of a bounded number of frequent tokens, so only rare tokens are joined and the join has no hot keys.
The hashed weights have a fixed, validated size, and each version of them is broadcast once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.columns import text_or_empty
from forgepulse.llm.maxent import (
    FEATURES,
    Branches,
    MaxEntModel,
    compute_update_factors,
)
from forgepulse.operators.ranks import add_row_numbers_by_range
from forgepulse.runtime import materialize, measure

END = "\n"
SUFFIX_LENGTH = 2

# Longer tokens are replaced by their SHA-256, which bounds the size of the frequent-token table.
MAX_TOKEN_BYTES = 80

MAX_FREQUENT_TOKENS = 1 << 18
MIN_FREQUENT_SHARE = 2.0**-24

# Within a branch, tokens in the same log-scale count bin share a prior, bounding the number of priors.
PRIORS_PER_DOUBLING = 32

COUNT_CHUNK_BYTES = 4 << 20
MAX_WEIGHT_BYTES = 256 << 20

# A task's gradient can be as large as the weight tables, so it should cover this many tokens to
# justify the shuffle. It may cover fewer if cores would otherwise be idle.
TOKENS_PER_GRADIENT = 4_000_000
MIN_TOKENS_PER_GRADIENT = 100_000
ROWS_PER_BLOCK = 128

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, step int, symbols binary, n_known bigint, "
)
_ENCODED_SCHEMA += "log_counts double, rare array<string>"


def score_corpus(
    docs: DataFrame, num_classes: int = 32, hash_bits: int = 14, steps: int = 5
) -> DataFrame:
    """Train on the (doc_id, text, held_out) rows that are not held out, then score all rows.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, and the text's log10 probability under add-one unigrams
    (`base_score`) and under the model (`score`). Training runs for one epoch, in `steps`
    synchronous gradient updates. Each softmax has `num_classes` outputs, and the class hierarchy is
    as deep as the vocabulary requires. Each feature is hashed into 2 ** `hash_bits` weight rows.

    A null text is just the end token, and a null `held_out` is false. Duplicate rows are each
    counted. Texts are never truncated. Frequency ties are broken by code point. Without training
    rows, all possible symbols are equally likely. Empty input returns no rows, and other columns
    are ignored.
    """
    if not 2 <= num_classes <= 256:
        raise ValueError("num_classes must be from 2 to 256")
    if 4 * num_classes * len(FEATURES) << hash_bits > MAX_WEIGHT_BYTES:
        raise ValueError("the weights would be too large to broadcast; lower hash_bits")
    texts = docs.select(
        *named_columns(
            doc_id="bigint(doc_id)",
            held_out="held_out IS TRUE",
            step=pmod(F.hash("doc_id", text_or_empty()), lit(steps)),
            text=make_valid_utf8(text_or_empty()),
        )
    )
    spark = docs.sparkSession
    num_cells = num_classes**2
    counts = _count_tokens(texts.select("text", "held_out"), num_cells)
    vocabulary, cell_counts, branches = _build_vocabulary(
        counts.where("n > 0"), num_cells
    )
    totals = measure(
        vocabulary,
        tokens="coalesce(sum(n), 0)",
        distinct="count(*)",
        last="max(symbol)",
    )
    encoding = _SymbolEncoding(
        num_cells, np.min_scalar_type(max(totals.last or 0, num_cells))
    )
    encode = partial(
        encoding.encode, frequent=_collect_frequent_tokens(counts, vocabulary)
    )
    row_id = monotonically_increasing_id() * steps + col("step")
    encoded = materialize(
        texts.mapInArrow(encode, _ENCODED_SCHEMA).withColumn("row", row_id), ["step"]
    )
    rare = _rare_tokens(encoded, vocabulary).withColumn(
        "step", expr(f"int(row % {steps})")
    )
    join_inputs = encoded.drop("rare"), materialize(rare, ["step"])

    model = MaxEntModel.from_prior(cell_counts / cell_counts.sum(), hash_bits, branches)
    num_tasks = _num_gradients(spark, (totals.tokens + 1) / steps)
    # A join uses at least the session's shuffle partition count, so each task handles several.
    num_partitions = num_tasks * ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / num_tasks
    )
    for step in range(steps):
        step_docs, step_rare = (
            df.where(f"step = {step}").repartition(num_partitions, "row")
            for df in join_inputs
        )
        train_batch = step_docs.where("NOT held_out").join(
            step_rare.hint("merge"), "row", "left"
        )
        train_batch = train_batch.select("symbols", "found").coalesce(num_tasks)
        _learn(model, train_batch, encoding, rate=0.45 / (1 + step / 2))
    broadcast_model = _BroadcastModel(spark, model)

    def score(packed: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.get().log10_probabilities(*encoding.decode(packed, found))
        )

    n_tokens = f"(length(symbols) DIV {encoding.dtype.itemsize})"
    log_total = f"log10({totals.tokens + totals.distinct + 1}L)"
    return (
        join_inputs[0]
        .join(join_inputs[1].hint("merge"), "row", "left")
        .select(
            "doc_id",
            "held_out",
            *named_columns(
                n_tokens=n_tokens,
                n_known="n_known + coalesce(array_size(found), 0)",
                train_tokens=f"{totals.tokens}L",
                base_score=f"log_counts + coalesce(rare_log_counts, 0) - {n_tokens} * {log_total}",
                score=arrow_udf(score, "double")("symbols", "found"),
            ),
        )
    )


def _suffix_symbols(words: pa.Array, num_cells: int) -> np.ndarray:
    """Hash each word's suffix to a branch, which is a cell in the last quarter of the grid."""
    hashes = arrays.hash_strings(pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH))
    return (num_cells - 1 - hashes % (num_cells // 4)).astype(np.int32)


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    codes, words, counts = arrays.tokenize_lowercase(texts)
    # Words never contain a space, so they cannot collide with a digest token.
    is_long = pc.greater(pc.binary_length(words), MAX_TOKEN_BYTES)
    digests = [
        f"{sha256(word.encode()).hexdigest()} {word[-SUFFIX_LENGTH:]}"
        for word in words.filter(is_long).to_pylist()
    ]
    if digests:
        words = pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
    vocabulary = pa.concat_arrays([words, pa.array([END], words.type)])
    return arrays.TokenizedTexts(
        np.insert(codes, np.cumsum(counts), len(words)), vocabulary, counts + 1
    )


def _count_tokens(texts: DataFrame, num_cells: int) -> DataFrame:
    """Return each distinct `token` with its suffix symbol (`ending`) and counts `n` and `n_all`.

    `n` excludes held-out rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["text"], COUNT_CHUNK_BYTES):
                codes, tokens, lengths = _tokenize(batch["text"][chunk])
                held_out = (
                    batch["held_out"][chunk]
                    .to_numpy(zero_copy_only=False)
                    .repeat(lengths)
                )
                n_all = np.bincount(codes)
                columns = {
                    "token": tokens,
                    "ending": _suffix_symbols(tokens, num_cells),
                    "n": n_all - np.bincount(codes[held_out], minlength=len(tokens)),
                    "n_all": n_all,
                }
                yield pa.record_batch(columns).filter(n_all > 0)

    partial_counts = texts.mapInArrow(
        count_partition, "token string, ending int, n bigint, n_all bigint"
    )
    sums = named_columns(n="sum(n)", n_all="sum(n_all)")
    return materialize(partial_counts.groupBy("token", "ending").agg(*sums))


def _top_tokens(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    return counts.orderBy(col("token") != END, desc(count_col), "token").limit(limit)


def _build_vocabulary(
    counts: DataFrame, num_cells: int
) -> tuple[DataFrame, np.ndarray, Branches]:
    """Return all tokens with their `symbol`, plus smoothed counts per cell and within branches."""
    branch_cells = np.arange(num_cells - num_cells // 4, num_cells)
    columns = ["token", "n", "n_all"]
    top = _top_tokens(counts, "n", int(branch_cells[0])).select(columns).toArrow()
    head_tokens = counts.sparkSession.createDataFrame(
        top.append_column("symbol", [np.arange(len(top))])
    )
    tail_tokens = counts.join(broadcast(head_tokens), "token", "anti")
    ranked = tail_tokens.withColumn("rarity", -col("n"))
    ranked = add_row_numbers_by_range(ranked, ["ending"], ["rarity", "token"])
    ranked = ranked.selectExpr(
        *columns, f"ending + {len(branch_cells)}L * (position + 1) AS symbol"
    )

    runs = tail_tokens.groupBy(
        "ending", *named_columns(level=f"floor({PRIORS_PER_DOUBLING} * log2(n))")
    )
    runs = runs.agg(*named_columns(n="avg(n)", length="count(*)")).toArrow()
    runs = runs.sort_by([("ending", "ascending"), ("level", "descending")])
    cells, _, mean_counts, lengths = (column.to_numpy() for column in runs)
    # Each branch starts with its OOV symbol.
    branch_starts = np.searchsorted(cells, branch_cells)
    cells = np.insert(cells, branch_starts, branch_cells)
    lengths = np.insert(lengths, branch_starts, 1)
    smoothed = np.insert(mean_counts + 1, branch_starts, 1)
    cell_counts = np.bincount(cells, lengths * smoothed)
    cell_counts[: len(top)] = top["n"].to_numpy() + 1
    branches = Branches.from_runs(cells, lengths, smoothed)
    return materialize(ranked.unionByName(head_tokens)), cell_counts, branches


def _collect_frequent_tokens(
    counts: DataFrame, vocabulary: DataFrame
) -> pa.RecordBatch:
    """Collect (token, n, symbol) for the most frequent tokens, even those only in held-out rows."""
    oov_tokens = counts.where("n = 0").withColumnRenamed("ending", "symbol")
    min_count = counts.select(F.sum("n_all") * MIN_FREQUENT_SHARE).scalar()
    candidates = vocabulary.unionByName(oov_tokens).where(col("n_all") >= min_count)
    table = (
        _top_tokens(candidates, "n_all", MAX_FREQUENT_TOKENS).drop("n_all").toArrow()
    )
    return pa.record_batch([column.combine_chunks() for column in table], table.schema)


def _build_token_lookup(
    frequent: pa.RecordBatch,
) -> Callable[[pa.Array], pa.RecordBatch]:
    """Index `frequent` once and return a function mapping tokens to their rows, or nulls if absent.

    On a hash collision between two frequent tokens, the second is not found and is treated as rare.
    """
    hashes, rows = np.unique(arrays.hash_strings(frequent["token"]), return_index=True)
    index, rows = pd.Index(hashes), np.append(rows, 0)

    def look_up(tokens: pa.Array) -> pa.RecordBatch:
        positions = index.get_indexer(arrays.hash_strings(tokens))
        candidates = pa.array(rows[positions], mask=positions < 0)
        is_match = pc.equal(frequent["token"].take(candidates), tokens)
        return frequent.select(["n", "symbol"]).take(
            pc.if_else(is_match, candidates, None)
        )

    return look_up


@dataclass(frozen=True)
class _SymbolEncoding:
    """Encodes texts as packed symbols, with the branch's OOV symbol as a placeholder for rare tokens."""

    num_cells: int
    dtype: np.dtype

    def encode(
        self, batches: Iterator[pa.RecordBatch], frequent: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Encode texts as symbols, and sum the log counts of their frequent tokens.

        `rare` lists the tokens encoded as OOV symbols, with null for those already known to be OOV.
        """
        look_up = _build_token_lookup(frequent)
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["text"]):
                codes, tokens, lengths = _tokenize(batch["text"][chunk])
                offsets = arrays.lengths_to_offsets(lengths)
                entries = look_up(tokens)
                symbols = pc.coalesce(
                    entries["symbol"], _suffix_symbols(tokens, self.num_cells)
                )
                symbols = symbols.to_numpy().astype(self.dtype)
                train_counts = entries["n"].fill_null(0).to_numpy()
                is_oov = (train_counts == 0)[codes]
                rare = pc.if_else(entries["n"].is_null(), tokens, None).take(
                    codes[is_oov]
                )
                rare_offsets = arrays.lengths_to_offsets(is_oov)[offsets]
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][chunk]
                            for name in ("doc_id", "held_out", "step")
                        },
                        "symbols": arrays.pack(symbols[codes], offsets),
                        "n_known": lengths - np.diff(rare_offsets),
                        "log_counts": np.add.reduceat(
                            np.log10(train_counts + 1)[codes], offsets[:-1]
                        ),
                        "rare": pa.ListArray.from_arrays(rare_offsets, rare),
                    }
                )

    def decode(
        self, packed: pa.Array, found: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a batch of texts into symbols and offsets, filling in rare tokens from `found`."""
        symbols, offsets = arrays.unpack(packed, self.dtype)
        symbols = symbols.copy()
        first_branch = self.num_cells - self.num_cells // 4
        oov_positions = np.flatnonzero(
            (symbols >= first_branch) & (symbols < self.num_cells)
        )
        rare_indices, rare_symbols = (
            field.to_numpy() for field in found.flatten().flatten()
        )
        rows = arrays.segment_ids(found.value_lengths().fill_null(0).to_numpy())
        symbols[
            oov_positions[np.searchsorted(oov_positions, offsets)[rows] + rare_indices]
        ] = rare_symbols
        return symbols, offsets


def _rare_tokens(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up each `row`'s `rare` tokens, returning their symbols (`found`) and `rare_log_counts`."""
    exploded = encoded.selectExpr("row", "posexplode(rare) AS (number, token)")
    matched = exploded.join(vocabulary.hint("shuffle_hash"), "token")
    aggs = named_columns(
        found="collect_list(struct(number, symbol))",
        rare_log_counts="sum(log10(n + 1))",
    )
    return matched.repartition("row").groupBy("row").agg(*aggs)


class _BroadcastModel:
    """Wraps a model so that its weights are broadcast instead of serialized in each task closure."""

    def __init__(self, spark: SparkSession, model: MaxEntModel) -> None:
        self.weights: Broadcast = spark.sparkContext.broadcast(model.factors)
        self._without_weights = replace(model, factors=np.zeros(0))

    def get(self) -> MaxEntModel:
        return replace(self._without_weights, factors=self.weights.value)


def _num_gradients(spark: SparkSession, num_tokens: float) -> int:
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = min(num_cores, ceil(num_tokens / MIN_TOKENS_PER_GRADIENT))
    return max(min_tasks, round(num_tokens / TOKENS_PER_GRADIENT))


def _learn(
    model: MaxEntModel, train_batch: DataFrame, encoding: _SymbolEncoding, rate: float
) -> None:
    """Apply one gradient step in place. Map tasks count features, and reducers sum them by block.

    Counts are shuffled as bfloat16 (the upper 16 bits of a float32), and only for non-empty blocks.
    """
    num_classes = len(model.prior)
    broadcast_model = _BroadcastModel(train_batch.sparkSession, model)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.get()
        counts = np.zeros((2, *local_model.factors.shape), np.float32)
        for batch in batches:
            local_model.count_features(
                *encoding.decode(batch["symbols"], batch["found"]), counts
            )
        for row in range(0, len(local_model.factors), ROWS_PER_BLOCK):
            block = counts[:, row : row + ROWS_PER_BLOCK]
            if block[0].any():
                bf16_counts = (block.view(np.uint32) + 0x8000 >> 16).astype(np.uint16)
                yield pa.record_batch({"row": [row], "values": [bf16_counts.tobytes()]})

    def compute_block_update(blocks: pa.Table) -> pa.Table:
        bf16_counts = arrays.unpack(blocks["values"], np.uint16)[0].reshape(
            len(blocks), 2, -1
        )
        counts = (
            (bf16_counts.astype(np.uint32) << 16)
            .view(np.float32)
            .sum(axis=0, dtype=float)
        )
        factors = compute_update_factors(*counts, rate).astype(np.float32)
        return pa.table({"row": blocks["row"][:1], "values": [factors.tobytes()]})

    schema = "row bigint, values binary"
    by_block = train_batch.mapInArrow(count_features, schema).groupBy("row")
    updates = materialize(by_block.applyInArrow(compute_block_update, schema))
    broadcast_model.weights.destroy()
    for row, values in updates.toLocalIterator():
        factors = np.frombuffer(values, np.float32).reshape(-1, num_classes)
        model.factors[row : row + ROWS_PER_BLOCK] *= factors
