"""Running counts per repository, stored in streaming state.

The UDFs are closures, so this package does not need to be installed on the executors.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forgepulse.functions.columns import named_columns

# Null sentinels for timestamps in epoch microseconds, since pandas int64 cannot hold nulls.
_NO_FIRST, _NO_LAST = 2**62, -(2**62)

_COUNTS_SCHEMA = "repo_id bigint, detail string, n bigint, first bigint, last bigint"
_STATE_SCHEMA = "details array<string>, counts array<bigint>, first bigint, last bigint"

TIMESTAMP_EXPRS = {
    "first_at": f"timestamp_micros(nullif(first, {_NO_FIRST}))",
    "last_at": f"timestamp_micros(nullif(last, {_NO_LAST}))",
}


def partial_counts(df: DataFrame, detail_column: str) -> DataFrame:
    """Pre-aggregate each Arrow batch to (repo_id, detail, n, first, last) before any shuffle.

    Stateful operators have no map-side aggregation, so a high-volume repository would overload
    its task. `TIMESTAMP_EXPRS` converts the last two columns back to `created_at` timestamps.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["repo_id", "detail"], use_threads=False)
            aggregated = groups.aggregate(
                [([], "count_all"), ("first", "min"), ("last", "max")]
            )
            column_renames = {
                "count_all": "n",
                "first_min": "first",
                "last_max": "last",
            }
            yield from aggregated.rename_columns(column_renames).to_batches()

    first_expr, last_expr = (
        f"coalesce(unix_micros(created_at), {sentinel})"
        for sentinel in (_NO_FIRST, _NO_LAST)
    )
    projected_df = df.select(
        "repo_id",
        *named_columns(detail=detail_column, first=first_expr, last=last_expr),
    )
    return projected_df.mapInArrow(aggregate_batches, _COUNTS_SCHEMA)


def running_counts(df: DataFrame, detail_column: str) -> DataFrame:
    """Return running counts by `detail_column` for each repository updated in a micro-batch.

    Each repository has a single state row, so `detail_column` should have low cardinality. The
    output has one (repo_id, detail, n) row per value, with the repository's overall `first_at`
    and `last_at`.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        details, counts, first, last = state.getOption or ([], [], _NO_FIRST, _NO_LAST)
        totals = Counter(dict(zip(details, counts)))
        for batch in batches:
            for _, value, n, row_first, row_last in batch.to_numpy(
                object, na_value=None
            ).tolist():
                totals[value] += n
                first, last = min(first, row_first), max(last, row_last)
        state.update((list(totals), list(totals.values()), first, last))
        output_rows = [
            (*key, *detail_count, first, last) for detail_count in totals.items()
        ]
        yield pd.DataFrame(output_rows, columns=batch.columns, dtype=object)

    grouped_by_repo = partial_counts(df, detail_column).groupBy("repo_id")
    no_timeout = GroupStateTimeout.NoTimeout
    totals_df = grouped_by_repo.applyInPandasWithState(
        update_state, _COUNTS_SCHEMA, _STATE_SCHEMA, "update", no_timeout
    )
    return totals_df.select(
        "repo_id", "n", *named_columns(**{detail_column: "detail"}, **TIMESTAMP_EXPRS)
    )
