"""Overall repository health score, based on fixed thresholds that are easy to verify by hand.

Thresholds are absolute rather than rank-based, so a repository's score does not change when other
repositories are added to the table.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from forgepulse.functions.columns import named_columns


class Pillar(NamedTuple):
    """A health dimension, scored as the mean of its `signals` (SQL expressions in [0, 1] or null)."""

    weight: int
    signals: Sequence[str]


def _capped_ratio(value: str, full: str) -> str:
    return f"if({value} > {full}, 1, {value} / {full})"


def _saturating_score(count: str, full: int) -> str:
    """Build a log-scaled score that saturates at 1 once `count` reaches `full`."""
    return _capped_ratio(f"log1p({count})", f"log1p({full})")


def _recency_decay(days: str, half_life: int) -> str:
    return f"pow(0.5D, if({days} < 0, 0, {days}) / {half_life})"


def _zero_if_empty(count: str, signal: str) -> str:
    """Use 0 when `count` is zero, otherwise `signal`, so nulls from a failed endpoint stay null."""
    return f"if({count} = 0, 0, {signal})"


PILLARS = {
    "activity": Pillar(
        30,
        [
            _recency_decay("days_since_push", half_life=180),
            _saturating_score("num_events", full=100),
            _zero_if_empty("num_events", _capped_ratio("event_type_entropy", "ln(5)")),
        ],
    ),
    "community": Pillar(
        25,
        [
            _saturating_score("num_contributors", full=25),
            _zero_if_empty(
                "total_contributions",
                _capped_ratio("(1 - top1_contribution_share)", "0.6D"),
            ),
            "(has_IssuesEvent + has_PullRequestEvent + has_IssueCommentEvent) / 3",
        ],
    ),
    "releases": Pillar(
        15,
        [
            _saturating_score("num_tags", full=15),
            _zero_if_empty("num_tags", "stable_tag_ratio"),
            _zero_if_empty("num_tags", "semver_tag_ratio"),
        ],
    ),
    "popularity": Pillar(
        10,
        [
            _saturating_score("stargazers_count", full=1000),
            _saturating_score("forks_count", full=200),
            _saturating_score("subscribers_count", full=50),
        ],
    ),
    "operations": Pillar(
        8,
        [
            "has_deployments",
            _zero_if_empty(
                "num_deployments",
                _recency_decay("deployment_recency_days", half_life=90),
            ),
        ],
    ),
    "openness": Pillar(
        7, ["has_issues", "has_pull_requests", "has_discussions", "allow_forking"]
    ),
    "codebase": Pillar(5, ["1 - minor_lang_ratio", "1 - markup_ratio"]),
}

# Minimum score for each grade.
GRADES = {"A": 80, "B": 65, "C": 50, "D": 35, "F": 0}

# Score multiplier for archived or disabled repositories, low enough that they always get an F.
CLOSED_FACTOR = 0.3


def health_score(
    features: DataFrame, pillars: Mapping[str, Pillar] = PILLARS
) -> DataFrame:
    """Compute a 0-100 health score, a grade and per-pillar scores for each repository.

    Null signals earn no points, so a failed fetch can never raise the health score. `coverage` is
    the weighted fraction of non-null signals, and `best_case_score` assumes the maximum value for
    null ones. Each pillar score is the mean of its non-null signals. If every signal is null, the
    scores and grade are null.
    """
    signal_exprs = {
        name: "array_compact(array("
        + ", ".join(f"double({s})" for s in pillar.signals)
        + "))"
        for name, pillar in pillars.items()
    }
    pillar_scores = {
        f"{name}_score": f"100 * try_divide(reduce({name}, 0D, (sum, x) -> sum + x), size({name}))"
        for name in pillars
    }

    def weighted_sum(term: Callable[[str], str]) -> str:
        return " + ".join(
            f"{pillar.weight} * {term(name)}" for name, pillar in pillars.items()
        )

    def pillar_coverage(name: str) -> str:
        return f"size({name}) / {len(pillars[name].signals)}"

    total_weight = sum(pillar.weight for pillar in pillars.values())
    coverage = f"({weighted_sum(pillar_coverage)}) / {total_weight}"
    points = weighted_sum(
        lambda name: f"coalesce({name}_score, 0) * {pillar_coverage(name)}"
    )

    def overall_score(imputed_score: int) -> str:
        score = f"({points}) / {total_weight} + {imputed_score} * (1 - coverage)"
        return f"if(coverage > 0, round(({score}) * if(closed, {CLOSED_FACTOR}D, 1), 2), NULL)"

    grade_cases = " ".join(
        f"WHEN health_score >= {min_score} THEN '{grade}'"
        for grade, min_score in GRADES.items()
    )
    summary_cols = [
        "health_score",
        *named_columns(grade=f"CASE {grade_cases} END"),
        "coverage",
        "best_case_score",
    ]
    return (
        features.select(
            "repo_id", *named_columns(closed="archived OR disabled", **signal_exprs)
        )
        .select("*", *named_columns(coverage=coverage, **pillar_scores))
        .select(
            "*",
            *named_columns(
                health_score=overall_score(0), best_case_score=overall_score(100)
            ),
        )
        .select("repo_id", *summary_cols, *pillar_scores)
    )
