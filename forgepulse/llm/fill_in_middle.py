"""Transform texts for fill-in-the-middle (FIM) training, based on Bavarian et al. (2022).

Each text is split at two line, word or character boundaries, and the middle is moved to the end.
Each task stores the boundaries of a batch of texts in one `BoundarySet`: two rank queries count a
text's units and two select queries give its cut offsets. The Python UDF returns only those numbers,
and no shuffle is required.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    conv,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.boundary_set import BoundarySet
from forgepulse.llm.columns import text_or_empty
from forgepulse.runtime import evaluate_once

UNITS = ("line", "word", "character")
OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. They must be unambiguous next to any text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(token in other for token, other in permutations(tokens, 2))
        overlapping = any(
            other.startswith(token[start:])
            for token, other in product(tokens, tokens)
            for start in range(1, len(token))
        )
        if nested or overlapping:
            raise ValueError(
                "no sentinel may hold another, or end as any of them begins"
            )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 0,
    rate_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add `n_units`, `form`, the lengths `prefix_chars` and `middle_chars`, and the `output` text.

    A line includes its line break, and a word includes its trailing whitespace. The transform is
    applied to `rate_percent` of the texts; of those, `spm_percent` use the `spm` format (suffix,
    prefix, middle) and the rest use `psm`. Any segment may be empty. Unselected texts, null or
    empty texts, and texts that contain a sentinel stay `plain`, with null lengths.

    All random choices are derived from the SHA-256 of `seed:doc_id`, so results are deterministic
    across reruns and duplicate rows. A null id is hashed as an empty string. Texts are never
    truncated, and invalid UTF-8 is decoded as replacement characters. Empty input yields empty
    output, and existing columns with the same name as an output column are overwritten.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")

    def find_cuts(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        cuts = [
            cut_offsets(texts[chunk], draws[:, chunk], unit)
            for chunk in arrays.iter_chunk_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack(cuts)), ["n_units", "start", "end"]
        )

    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    draws = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    rows = docs.drop(*OUTPUT_COLUMNS).select(
        *named_columns(
            row=struct("*"), text=make_valid_utf8(text_or_empty()), draws=array(*draws)
        )
    )
    text, draws_col = col("text"), col("draws")
    find_cuts_udf = arrow_udf(find_cuts, "n_units bigint, start bigint, end bigint")
    has_sentinel = greatest(*[text.contains(token) for token in astuple(sentinels)])
    form = (
        when(
            (text == "") | has_sentinel | (draws_col[2] % 100 >= rate_percent), "plain"
        )
        .when(draws_col[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    return evaluate_once(
        rows, cuts=find_cuts_udf(text, draws_col[0], draws_col[1]), form=form
    ).select(
        "row.*",
        "cuts.n_units",
        "form",
        *named_columns(
            prefix_chars="if(form = 'plain', NULL, cuts.start)",
            middle_chars="if(form = 'plain', NULL, cuts.end - cuts.start)",
            output=_format_fim_output(sentinels),
        ),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    head = substring_index(output, sentinels.middle, 1)

    def extract_segment(token: str, other_token: str) -> Column:
        return substring_index(substring_index(head, token, -1), other_token, 1)

    prefix, suffix = (
        extract_segment(*tokens)
        for tokens in permutations([sentinels.prefix, sentinels.suffix])
    )
    middle = substring_index(output, sentinels.middle, -1)
    return when(form == "plain", output).otherwise(concat(prefix, middle, suffix))


def cut_offsets(texts: pa.Array, draws: np.ndarray, unit: str) -> np.ndarray:
    """Return a three-row array with each text's unit count and its two cut offsets in code points.

    Each of a text's two `draws` selects one of its unit boundaries, including its start and end.
    """
    utf8_bytes, _ = arrays.flatten_strings(texts)
    text_offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.ones(text_offsets[-1] + 1, bool)
    is_boundary[1:-1] = _find_unit_boundaries(
        utf8_bytes[utf8_bytes & 0xC0 != 0x80], unit
    )
    is_boundary[text_offsets] = True
    boundaries = BoundarySet.of(np.flatnonzero(is_boundary))

    ranks = boundaries.rank(text_offsets)
    n_units = np.diff(ranks)
    cut_ranks = ranks[:-1] + np.sort(draws % (n_units + 1), axis=0)
    return np.vstack(
        [
            n_units,
            boundaries.select(cut_ranks.ravel()).reshape(2, -1) - text_offsets[:-1],
        ]
    )


def _find_unit_boundaries(first_bytes: np.ndarray, unit: str) -> np.ndarray | bool:
    """Return a mask of unit boundaries between adjacent code points, given the first byte of each."""
    if unit == "line":
        return first_bytes[:-1] == ord("\n")
    if unit == "word":
        is_space = np.isin(first_bytes, list(b" \t\n\v\f\r"))
        return is_space[:-1] & ~is_space[1:]
    return True


def _format_fim_output(sentinels: Sentinels) -> Column:
    prefix = lit(sentinels.prefix), expr("left(text, cuts.start)")
    middle = lit(sentinels.middle), expr(
        "substr(text, cuts.start + 1, cuts.end - cuts.start)"
    )
    suffix = lit(sentinels.suffix), expr("substr(text, cuts.end + 1)")
    return (
        when(col("form") == "psm", concat(*prefix, *suffix, *middle))
        .when(col("form") == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(col("text"))
    )


# DuckDB reference query for the output of the `infilling_examples` job.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           sha256(concat('7:', doc_id)) AS digest,
           ('0x' || digest[1:8])::BIGINT % (n + 1) AS one_cut,
           ('0x' || digest[9:16])::BIGINT % (n + 1) AS other_cut,
           least(one_cut, other_cut) AS low, greatest(one_cut, other_cut) AS high
    FROM documents
), parts AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN ('0x' || digest[25:32])::BIGINT % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""
