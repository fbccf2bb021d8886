"""Default settings for the code-hosting service and the reporting date."""

from datetime import UTC, datetime

API_PREFIX = "https://api.forge.example/"

# Ages are computed against a fixed timestamp, not the current time, so reruns are deterministic.
AS_OF = datetime(2026, 4, 1, tzinfo=UTC)

# Number of items per page returned by a list endpoint.
PAGE_SIZE = 30

# Endpoints whose responses are aggregated into features.
FEATURE_ENDPOINTS = ("contributors", "languages", "tags", "events", "deployments")

# Endpoints that list users whose counts are already in the root document.
AUDIENCE_ENDPOINTS = ("stargazers", "subscribers")

ENDPOINTS = FEATURE_ENDPOINTS + AUDIENCE_ENDPOINTS

# Report labels for a missing group and for a subtotal.
NO_GROUP = "(none)"
ALL_GROUPS = "(all)"
