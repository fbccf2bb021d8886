"""Deduplicate repositories that are listed more than once or under different names."""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, translate, trim

from forgepulse.crawl.responses import look_up_requests
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import read_members
from forgepulse.functions.links import root_url
from forgepulse.operators.lookup import salted_lookup
from forgepulse.runtime import materialize


def resolve_names(names: DataFrame, responses: DataFrame, api_prefix: str) -> DataFrame:
    """Map each repo_id to its `canonical_id`, `matched_by`, `current_name` and `num_entries`.

    Entries whose root documents share an id are one repository (`id`), and the lowest repo_id is
    canonical. An entry without a root id is matched on a repository's listed or current name
    (`name`). The rest are grouped by name alone (`none`). Name matching ignores ASCII case and
    surrounding spaces. Distinct ids are never merged by name, since a released name can be reused
    by another repository.

    Only `id` and `full_name` are projected from the root documents, and no group is ever collected
    into a single task.
    """
    read_root_fields = partial(
        read_members, id=("id", "bigint"), name=("full_name", "string")
    )
    requests = names.select(
        "repo_id", "full_name", root_url("full_name", api_prefix).alias("url")
    )
    roots = look_up_requests(
        requests,
        responses,
        read_root_fields,
        root_id="content.id",
        root_name="content.name",
    )
    entries = materialize(
        roots.select("repo_id", "root_id", "root_name", _name_key("full_name"))
    )
    with_id = entries.filter("root_id IS NOT NULL")
    without_id = entries.filter("root_id IS NULL")

    canonical_entries = with_id.groupBy("root_id").agg(
        *named_columns(leader="min(struct(repo_id, root_name))")
    )
    by_id = materialize(_spread(with_id, canonical_entries, "root_id"))
    alias_key = explode(array("name_key", _name_key("root_name"))).alias("name_key")
    aliases = (
        by_id.select("leader", alias_key)
        .groupBy("name_key")
        .agg(*named_columns(leader="min(leader)"))
    )
    name_groups = without_id.groupBy("name_key").agg(
        *named_columns(lowest_id="min(repo_id)")
    )
    by_name = _spread(
        without_id, name_groups.join(aliases, "name_key", "left"), "name_key"
    )

    resolved_columns = named_columns(
        canonical_id="coalesce(leader.repo_id, lowest_id)",
        matched_by="nvl2(root_id, 'id', nvl2(leader, 'name', 'none'))",
        current_name="leader.root_name",
    )
    all_entries = by_id.unionByName(by_name, allowMissingColumns=True)
    mapping = materialize(all_entries.select("repo_id", *resolved_columns))
    group_sizes = mapping.groupBy("canonical_id").agg(
        *named_columns(num_entries="count(*)")
    )
    return _spread(mapping, group_sizes, "canonical_id").select(
        *mapping.columns, "num_entries"
    )


def filter_canonical_names(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the canonical row of `names` for each repository, unchanged."""
    return names.join(mapping.filter("repo_id = canonical_id"), "repo_id", "semi")


def _name_key(name: str) -> Column:
    return translate(trim(name), ascii_uppercase, ascii_lowercase).alias("name_key")


def _spread(entries: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    return salted_lookup(entries, groups, [join_key], spread_by=["repo_id"])
