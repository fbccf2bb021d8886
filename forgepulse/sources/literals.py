"""Small DataFrames built from literals. Unlike `createDataFrame`, these need no Python workers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def single_column_table(
    spark: SparkSession, column: str, values: Iterable[object]
) -> DataFrame:
    """Return one row per value. Reports join to this to keep groups with a zero count."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows and a DDL schema string."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_structs))
