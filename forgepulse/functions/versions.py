"""Version pattern matching for tag names and deployment refs. Null names never match."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract

# \A and \z anchor the whole name; `$` would also accept a trailing line break.
SEMVER = r"\Av?([0-9]+)\.([0-9]+)\.([0-9]+)"
STABLE = SEMVER + r"\z"
PRERELEASE = r"(?i)(?<![a-z])(dev|rc|alpha|beta)(?![a-z])"
VERSION_LIKE = r"v[0-9]+\.[0-9]+\.[0-9]+"

VERSION_PARTS = ("major", "minor", "patch")


def _matches(name: str, pattern: str) -> Column:
    return coalesce(col(name).rlike(pattern), lit(False))


def is_stable(name: str) -> Column:
    """Check whether the entire name is a version, such as `v1.2.3` or `1.2.3`."""
    return _matches(name, STABLE)


def is_semver(name: str) -> Column:
    """Check whether the name starts with a version, such as `v1.2.3+build7`."""
    return _matches(name, SEMVER)


def is_prerelease(name: str) -> Column:
    """Check whether the name has a standalone prerelease label: `v1.2.0rc1` does, `arcade` does not."""
    return _matches(name, PRERELEASE)


def is_version_like(ref: str) -> Column:
    """Check whether the ref contains a version such as `v1.2.3`, which suggests that it is a tag."""
    return _matches(ref, VERSION_LIKE)


def version_part(name: str, part: str) -> Column:
    """Extract the major, minor or patch number. Returns null if there is no version or on bigint overflow."""
    digits = regexp_extract(name, SEMVER, VERSION_PARTS.index(part) + 1)
    return nullif(digits, lit("")).try_cast("bigint")
