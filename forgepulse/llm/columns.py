"""Column expressions over documents that several operators share."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forgepulse.llm.arrays import iter_chunk_slices

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """A join key that tells rows apart even where `doc_id` is null or repeated.

    Keys sort by `doc_id`, nulls last. Rows that are equal in id and text share one.
    """
    return struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(folds: int, remainder: int) -> Column:
    """Whether the CRC-32 of `doc_id`, as text, leaves this remainder. False without an id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(remainder)


def annotate(
    rows: DataFrame,
    function: Callable[[pa.Array], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns of `schema`, which `function` computes for a chunk of whole texts.

    It sees null as empty and broken UTF-8 as replacement characters, and returns one sequence of
    values for each new column. Only the text travels to Python.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(fields))

    def by_chunk(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(function(texts[part]), arrow_schema)
            for part in iter_chunk_slices(texts)
        ]
        return pa.concat_batches(parts).to_struct_array()

    results = arrow_udf(by_chunk, fields)(make_valid_utf8(text_or_empty(column)))
    # Behind a generator, the function is not evaluated again for a filter on its results.
    return rows.drop(*fields.names).select("*", inline(array(results)))
