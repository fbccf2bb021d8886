"""Kaplan-Meier survival analysis of how long repositories stay maintained."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product, sqrt, when

from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.settings import NO_GROUP

IDLE_DAYS = 365


def survival_curves(
    repos: DataFrame, as_of: datetime, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Estimate repository survival curves, overall and by owner type.

    A lifetime runs from creation to the last push. It has ended if the repository is archived or
    has been idle for `idle_days`; otherwise it is right-censored. The standard error uses
    Greenwood's formula. Repositories are aggregated by lifetime in days first, so window partition
    size is bounded by the number of days.
    """
    is_idle = (
        times.whole_units_between(
            "pushed_at", times.timestamp_literal(as_of), times.DAY
        )
        >= idle_days
    )
    lifetimes = repos.filter("pushed_at >= created_at").select(
        *named_columns(
            cohort=f"explode(array('all', concat('owner:', coalesce(owner.type, '{NO_GROUP}'))))",
            lifetime_days=times.whole_units_between(
                "created_at", "pushed_at", times.DAY
            ),
            has_ended=expr("archived IS TRUE") | is_idle,
        )
    )
    lifetime_counts = lifetimes.groupBy("cohort", "lifetime_days").agg(
        *named_columns(
            num_ended="count_if(has_ended)", num_alive="count_if(NOT has_ended)"
        )
    )
    cohort_window = Window.partitionBy("cohort")
    asc_window = cohort_window.orderBy("lifetime_days")
    desc_window = cohort_window.orderBy(desc("lifetime_days"))
    at_risk = F.sum(expr("num_ended + num_alive")).over(desc_window)
    survival = product(expr("1 - num_ended / num_at_risk")).over(asc_window)
    greenwood_sum = F.sum(
        expr("try_divide(num_ended / num_at_risk, num_at_risk - num_ended)")
    )
    std_error = when(
        expr("num_ended < num_at_risk"), survival * sqrt(greenwood_sum.over(asc_window))
    )
    return lifetime_counts.withColumn("num_at_risk", at_risk).select(
        "cohort",
        "lifetime_days",
        "num_at_risk",
        "num_ended",
        "num_alive",
        *named_columns(survival=survival, std_error=std_error),
    )
