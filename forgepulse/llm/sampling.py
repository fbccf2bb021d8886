"""Size-bounded stratified sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, pmod

from forgepulse.runtime import materialize

HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, size: int, hash_col: Column, stratum: str = "''"
) -> DataFrame:
    """Sample at most `size` distinct rows, roughly balanced across the SQL expression `stratum`.

    Rows are selected by `hash_col`, so the result is independent of row order and partitioning.
    Strata are counted first, so unselected rows are filtered out during the scan.
    """
    counts = df.groupBy(expr(stratum).alias("_stratum")).agg(count("*").alias("_count"))
    # A sample cannot contain more strata than rows, which bounds the broadcast size.
    counts = materialize(counts.orderBy(desc("_count"), "_stratum").limit(size))
    rank = pmod(hash_col, lit(HASH_RANGE)) / HASH_RANGE * col("_count")
    joined_df = df.join(broadcast(counts), expr(stratum) == col("_stratum"))
    sampled_df = joined_df.withColumn("_rank", rank).filter(
        rank < size / max(1, counts.count())
    )
    return (
        sampled_df.distinct()
        .orderBy("_rank", "_stratum")
        .limit(size)
        .select(df.columns)
    )
