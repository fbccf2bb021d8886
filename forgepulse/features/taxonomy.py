"""Language shares for a custom taxonomy, in which a language may belong to multiple groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from forgepulse.features.languages import Taxonomy, language_features
from forgepulse.features.table import Archive
from forgepulse.functions.columns import named_columns, quoted

OTHER = "other"

# A broader taxonomy than the built-in ones. It also serves as an example of the format.
GROUPS: Taxonomy = {
    "compiled": ("C", "C++", "C#", "Rust", "Go", "Java", "Kotlin", "Swift"),
    "interpreted": ("Python", "JavaScript", "TypeScript", "Ruby", "PHP"),
    "script": ("Shell", "PowerShell"),
    "infra": ("Shell", "Dockerfile", "HCL", "Nix"),
    "markup": ("HTML", "CSS", "SCSS", "XSLT"),
    "build": ("Meson", "Makefile", "CMake"),
}


def compute_group_shares(archive: Archive, taxonomy: Taxonomy) -> DataFrame:
    """Compute arrays of language `counts` and byte `shares` per repository, in group order.

    The last group is `other`, which holds unclassified languages. Names must match exactly. A
    language counts toward every group it belongs to, so shares can sum to more than 1. Shares are
    null for a repository with no bytes, and both arrays are null if its languages were not fully
    fetched.
    """
    predicates = _group_predicates(taxonomy).values()
    num_bytes = coalesce(col("bytes").cast("double"), lit(0))
    group_totals = [
        F.sum(when(is_member, num_bytes).otherwise(0)) for is_member in predicates
    ]
    by_repository = archive.languages.groupBy("repo_id").agg(
        array(*map(count_if, predicates)).alias("counts"),
        array(
            *[try_divide(group_total, F.sum(num_bytes)) for group_total in group_totals]
        ).alias("shares"),
    )
    failures = archive.failures.filter("endpoint = 'languages'")
    failure_flags = failures.selectExpr("repo_id", "true AS failed").distinct()
    output_columns = named_columns(
        counts=f"if(failed, NULL, coalesce(counts, array_repeat(0L, {len(predicates)})))",
        shares="if(failed, NULL, shares)",
    )
    repos = archive.repos.select("repo_id").join(failure_flags, "repo_id", "left")
    return repos.join(by_repository, "repo_id", "left").select(
        "repo_id", *output_columns
    )


def with_group_ratios(
    features: DataFrame, archive: Archive, taxonomy: Taxonomy
) -> DataFrame:
    """Add a `<group>_ratio` column per group, replacing any built-in language share of that name."""
    ratio_names = [f"{group}_ratio" for group in _group_predicates(taxonomy)]
    non_language_columns = features.drop(
        *language_features(archive.languages).columns
    ).columns
    lowercase_names = [name.lower() for name in (*non_language_columns, *ratio_names)]
    if collisions := [
        name for name in ratio_names if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(
            f"these groups' columns would hide other features: {collisions}"
        )
    ratios = {name: get("shares", index) for index, name in enumerate(ratio_names)}
    shares = compute_group_shares(archive, taxonomy).drop("counts")
    return features.join(shares, "repo_id").withColumns(ratios).drop("shares")


def unpivot_group_ratios(
    features: DataFrame, archive: Archive, taxonomy: Taxonomy
) -> DataFrame:
    """Unpivot `with_group_ratios` output to one row per repository and group, adding `num_languages`."""
    group_fields = [
        named_columns(
            language_group=lit(group),
            num_languages=get("counts", index),
            ratio=col(quoted(f"{group}_ratio")),
        )
        for index, group in enumerate(_group_predicates(taxonomy))
    ]
    with_counts = features.join(compute_group_shares(archive, taxonomy), "repo_id")
    return with_counts.select("repo_id", inline(array(*map(struct, group_fields))))


def find_unclassified_languages(languages: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the languages missing from the taxonomy, with their `num_repos` and `total_bytes`."""
    total_bytes_sql = "try_cast(sum(CAST(coalesce(bytes, 0) AS DECIMAL(19))) AS BIGINT)"
    unclassified = languages.filter(_is_unclassified(taxonomy)).groupBy("language")
    return unclassified.agg(
        *named_columns(num_repos="count(*)", total_bytes=total_bytes_sql)
    )


def _is_unclassified(taxonomy: Taxonomy) -> Column:
    return ~col("language").isin(
        [name for names in taxonomy.values() for name in names]
    )


def _group_predicates(taxonomy: Taxonomy) -> dict[str, Column]:
    predicates = {
        group: col("language").isin(list(names)) for group, names in taxonomy.items()
    }
    is_other = predicates.pop(OTHER, lit(False)) | _is_unclassified(taxonomy)
    return predicates | {OTHER: is_other}
