"""Features for the size and concentration of a repository's contributor base."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from forgepulse.functions.columns import named_columns
from forgepulse.operators.ranks import contains_median, rank_amounts, top_k_share


def contributor_features(contributors: DataFrame) -> DataFrame:
    """Return one row of features per repository that lists contributors.

    All entries are counted, including bots and duplicates, and a null commit count is treated as 0.
    The Gini coefficient and the median are exact. A total that overflows bigint is null, so that
    one corrupt count does not fail the job.
    """
    ranked = rank_amounts(contributors, ["repo_id"], "coalesce(contributions, 0)")
    # Across all pairs, an amount is added once per smaller row and subtracted once per larger row.
    pairwise_diff_sum = "sum(double(amount) * n * (n_total - n - 2 * n_above))"
    is_median = contains_median("n_above", "n", "n_total")
    return ranked.groupBy("repo_id").agg(
        *named_columns(
            num_contributors="sum(n)",
            total_contributions="try_cast(sum(CAST(amount AS DECIMAL(19)) * n) AS BIGINT)",
            top1_contribution_share=top_k_share(1),
            top5_contribution_share=top_k_share(5),
            contribution_gini=f"try_divide({pairwise_diff_sum}, sum(n) * sum(double(amount) * n))",
            median_contributions=avg(when(is_median, col("amount"))),
        )
    )
