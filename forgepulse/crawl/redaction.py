"""Redact personal identifiers and private text from responses so that a crawl can be shared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when

from forgepulse.crawl.policy import (
    IDENTIFIER_GROUP,
    Rule,
    make_drop_reason_fn,
    add_identifier_keys,
)
from forgepulse.crawl.responses import classify_responses
from forgepulse.crawl.retention import FEATURE_LINKS
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_members import drop_members
from forgepulse.runtime import evaluate_once

IDENTIFIER_KEYS = (
    "id",
    "node_id",
    "gravatar_id",
    "login",
    "display_login",
    "email",
    "avatar_url",
)

PRIVATE_PATTERNS = (
    "custom_properties",
    "[].actor",
    "[].payload.issue.body",
    "[].payload.comment.body",
)

# Keep the five endpoint links so that features can still be built from the redacted copy.
RULES = (
    Rule("keep", "endpoint", patterns=FEATURE_LINKS),
    Rule("drop", IDENTIFIER_GROUP),
    Rule("drop", "link", keys=("url", "homepage"), key_endings=("_url",)),
    Rule("drop", "other", patterns=PRIVATE_PATTERNS),
)

# Dropped members are counted by the group of the rule that matched them.
REDACTION_COUNTS = {
    "num_identifiers": f"group = '{IDENTIFIER_GROUP}'",
    "num_links": "group = 'link'",
    "num_other": f"group NOT IN ('{IDENTIFIER_GROUP}', 'link')",
}


def redact_responses(
    responses: DataFrame,
    rules: Sequence[Rule] = RULES,
    identifier_keys: Sequence[str] = IDENTIFIER_KEYS,
) -> DataFrame:
    """Redact each row's `body` and add the `REDACTION_COUNTS` columns for the dropped members.

    Object members are checked top-down at every depth and kept unless their first matching rule
    drops them. Descendants of a dropped member are removed but not counted. String contents are
    never scanned. The body of a failed fetch is set to null, since it cannot be checked member by
    member.
    """
    drop_reason_fn = make_drop_reason_fn(add_identifier_keys(rules, identifier_keys))
    cleaned = drop_members(when(col("ok"), make_valid_utf8("body")), drop_reason_fn)
    count_exprs = {
        name: f"bigint(coalesce(array_size(filter(cleaned.reasons, group -> {condition})), 0))"
        for name, condition in REDACTION_COUNTS.items()
    }
    with_cleaned = evaluate_once(classify_responses(responses), cleaned=cleaned)
    redacted = with_cleaned.withColumn("body", col("cleaned.cell"))
    return redacted.select(*responses.columns, *named_columns(**count_exprs))
