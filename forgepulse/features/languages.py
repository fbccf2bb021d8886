"""Features describing a repository's programming language composition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from forgepulse.functions.columns import named_columns
from forgepulse.operators.ranks import rank_amounts, top_k_share

Taxonomy = Mapping[str, Sequence[str]]

# Languages grouped by their role in a project.
ROLES: Taxonomy = {
    "main": ("Python", "C", "Java"),
    "infra": ("Shell", "Dockerfile"),
    "markup": ("HTML", "CSS"),
    "build": ("Meson",),
}

# Languages grouped by execution model.
KINDS: Taxonomy = {
    "compiled": ("C", "C++", "Rust", "Go", "Java", "Swift"),
    "interpreted": ("Python", "JavaScript", "Ruby", "PHP"),
    "script": ("Shell",),
    "markup": ("HTML", "CSS", "XSLT"),
    "build": ("Meson", "Makefile"),
}

MINOR_SHARE = 0.05


def _taxonomy_label(taxonomy: Taxonomy) -> Column:
    matches = [
        when(col("language").isin(*names), label) for label, names in taxonomy.items()
    ]
    return coalesce(*matches, lit("other"))


def classify_languages(
    languages: DataFrame, roles: Taxonomy = ROLES, kinds: Taxonomy = KINDS
) -> DataFrame:
    """Add `role` and `kind` columns by exact name match. Unlisted languages default to `other`."""
    return languages.withColumns(
        {"role": _taxonomy_label(roles), "kind": _taxonomy_label(kinds)}
    )


def language_features(
    languages: DataFrame, minor_share: float = MINOR_SHARE
) -> DataFrame:
    """Return one feature row per repository with languages.

    Shares are weighted by bytes, and null byte counts are treated as 0.
    """
    ranked = rank_amounts(
        classify_languages(languages),
        ["repo_id"],
        "coalesce(double(bytes), 0)",
        n_infra="count_if(role = 'infra')",
        n_markup="count_if(kind = 'markup')",
        n_compiled="count_if(kind = 'compiled')",
    ).selectExpr("*", "try_divide(amount, amount_total) AS share")

    def byte_share_sql(count_expr: str) -> str:
        return f"try_divide(sum(amount * {count_expr}), sum(amount * n))"

    return ranked.groupBy("repo_id").agg(
        *named_columns(
            primary_language_ratio=top_k_share(1),
            top2_ratio=top_k_share(2),
            top3_ratio=top_k_share(3),
            entropy="0 - sum(n * share * ln(share))",
            minor_lang_ratio=byte_share_sql(f"if(share < {float(minor_share)}D, n, 0)"),
            infra_ratio=byte_share_sql("n_infra"),
            markup_ratio=byte_share_sql("n_markup"),
            is_monolingual="sum(n) = 1",
            compiled_ratio=byte_share_sql("n_compiled"),
        )
    )


def get_primary_languages(languages: DataFrame) -> DataFrame:
    """Return each repository's `primary_language` by bytes and its total `repo_bytes`.

    Ties are broken by language name, in ascending order.
    """
    return (
        languages.filter("bytes > 0")
        .groupBy("repo_id")
        .agg(
            *named_columns(
                primary_language="min_by(language, struct(-bytes, language))",
                repo_bytes="sum(double(bytes))",
            )
        )
    )
