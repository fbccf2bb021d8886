"""Pure-Python reference implementations of the crawl jobs, used to verify Spark results."""

import json
import re
from collections import Counter, defaultdict, deque
from datetime import UTC, datetime
from itertools import pairwise
from operator import itemgetter

from forgepulse.crawl.fields import ALLOWED_KEYS
from forgepulse.crawl.ingest import ELEMENT_FIELDS, REPO_FIELD_TYPES
from forgepulse.crawl.retention import (
    AUDIENCE_LINKS,
    FEATURE_LINKS,
    IDENTIFIER_KEYS,
    KEPT_GROUPS,
    PRUNED_PATHS,
    STRIPPED_KEYS,
)
from forgepulse.plans.walks import OTHER_DOCUMENT_KEYS, OTHER_DOCUMENT_PRUNED_PATHS
from forgepulse.settings import API_PREFIX, ENDPOINTS
from forgepulse.sources.schemas import NESTED_KEYS, RESPONSE_SCHEMA
from tests.support import load, collect_rows


class JsonInteger(str):
    """A JSON integer that preserves its source text."""


class JsonFloat(str):
    """A non-integer JSON number that preserves its source text."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text or "",
        parse_int=JsonInteger,
        parse_float=JsonFloat,
        parse_constant=reject_constant,
    )


def is_valid(text):
    try:
        parse_json(text)
    except ValueError:
        return False
    return True


def kind(value):
    return {JsonInteger: "int", JsonFloat: "float"}.get(
        type(value), type(value).__name__
    )


def format_scalar(value):
    return None if kind(value) in ("dict", "list") else str(value)


def scalar_preview(value):
    """Return a truncated preview of a scalar. Container previews are tested separately."""
    return format_scalar(value) and format_scalar(value)[:120]


def strip_container_previews(result):
    """Collect a job's rows, checking the length of container previews and setting them to null."""
    rows = collect_rows(result)
    for row in rows:
        is_container = row.get("dtype") in ("dict", "list") and not row.get(
            "fetch_status"
        )
        if is_container and row.get("example_value"):
            assert len(row["example_value"]) <= 120
            row["example_value"] = None
    return rows


def outcome(response):
    if response is None:
        return "MissingResponse"
    if response["error_type"] is not None:
        return response["error_type"]
    if (response["status_code"] or 0) >= 400:
        return "HTTPError"
    return "success" if is_valid(response["body"]) else "JSONDecodeError"


def parse_response_body(response, expected_type):
    value = parse_json(response["body"]) if outcome(response) == "success" else None
    return value if kind(value) == expected_type else None


def is_api_url(value):
    return kind(value) == "str" and value.startswith(API_PREFIX)


def has_braces(value):
    return kind(value) == "str" and {"{", "}"} <= set(value)


def can_follow(value):
    return is_api_url(value) and not has_braces(value)


def iter_children(value):
    return {"dict": dict.items, "list": enumerate}.get(kind(value), lambda _: ())(value)


def walk_nodes(value, max_depth=float("inf"), segments=()):
    """Yield (path segments, value) per node, where a segment is an object key or a list index."""
    for segment, child in iter_children(value):
        yield (*segments, segment), child
        if len(segments) < max_depth:
            yield from walk_nodes(child, max_depth, (*segments, segment))


def format_path(segments, index_format="[{}]"):
    path = ""
    for segment in segments:
        path += (
            index_format.format(segment)
            if isinstance(segment, int)
            else "." * bool(path) + segment
        )
    return path


def typed(value, path, sql_type):
    for name in filter(None, path.split(".")):
        value = value.get(name) if kind(value) == "dict" else None
    if sql_type == "bigint":
        return (
            int(value)
            if kind(value) == "int" and -(2**63) <= int(value) < 2**63
            else None
        )
    if sql_type == "timestamp":
        try:
            return datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
        except (TypeError, ValueError):
            return None
    return (
        value if kind(value) == {"string": "str", "boolean": "bool"}[sql_type] else None
    )


def table(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def profile_schema(columns, documents):
    node_counts = Counter()
    doc_counts = Counter()
    group_sizes = Counter()
    for group, document in documents:
        fields = [
            (group, format_path(segments, "[]"), kind(value))
            for segments, value in walk_nodes(document)
        ]
        node_counts.update(fields)
        doc_counts.update(set(fields))
        group_sizes[group] += 1
    return table(
        columns,
        [
            (*f, node_counts[f], doc_counts[f], doc_counts[f] / group_sizes[f[0]])
            for f in node_counts
        ],
    )


class SlowCrawl:
    """Compute the expected rows of the crawl jobs, with one method per job."""

    def __init__(self, data_dir):
        self.folder = data_dir
        repo_names = load(data_dir, "repo_names")
        self.urls = {
            row["repo_id"]: f"{API_PREFIX}repos/{row['full_name']}"
            for row in repo_names
        }
        self.responses = {row["url"]: row for row in load(data_dir, "api_responses")}
        refetches = {row["fetch_id"]: row for row in load(data_dir, "api_refetches")}
        initial_fetches = [
            {**row, "fetch_id": float("-inf")} for row in self.responses.values()
        ]
        self.attempts = defaultdict(list)
        for row in sorted(
            [*initial_fetches, *refetches.values()],
            key=itemgetter("fetched_at", "fetch_id"),
        ):
            self.attempts[row["url"]].append(row)

    def _roots(self):
        return [
            (repo_id, root)
            for repo_id, url in self.urls.items()
            if (root := parse_response_body(self.responses.get(url), "dict"))
            is not None
        ]

    def _bodies(self):
        successful = (
            row for row in self.responses.values() if outcome(row) == "success"
        )
        return {row["url"]: parse_json(row["body"]) for row in successful}

    def _endpoint(self, root, name):
        response = self.responses.get(typed(root, f"{name}_url", "string"))
        return parse_response_body(response, "dict" if name == "languages" else "list")

    @property
    def failures(self):
        """The (repository, endpoint) pairs that have no usable response."""
        return [
            {"repo_id": repo_id, "endpoint": name}
            for repo_id, root in self._roots()
            for name in ENDPOINTS
            if self._endpoint(root, name) is None
        ]

    def scan_responses(self):
        bodies = self._bodies()
        rows = []
        for url, row in self.responses.items():
            body_type = kind(bodies[url]) if url in bodies else None
            num_items = len(bodies[url]) if body_type in ("dict", "list") else None
            rows.append((url, row["status_code"], outcome(row), body_type, num_items))
        return table("url status_code outcome body_type num_items", rows)

    def repo_documents(self):
        roots = dict(self._roots())
        rows = []
        for repo_id, url in self.urls.items():
            fetch_outcome = outcome(self.responses.get(url))
            if fetch_outcome == "success" and repo_id not in roots:
                fetch_outcome = "NotAnObject"
            rows.append(
                (
                    repo_id,
                    url,
                    fetch_outcome,
                    self.responses[url]["body"] if repo_id in roots else None,
                )
            )
        return table("repo_id url outcome doc", rows)

    def resolve_repo_names(self):
        def normalize(name):
            return name and name.strip(" ").encode().lower()

        roots = dict(self._roots())
        canonical_ids = {}
        aliases = {}
        unmatched_ids = {}
        rows = []
        repo_names = sorted(
            (x["repo_id"], x["full_name"]) for x in load(self.folder, "repo_names")
        )
        api_ids = {
            repo_id: typed(roots.get(repo_id), "id", "bigint")
            for repo_id, _ in repo_names
        }
        current_names = {
            repo_id: typed(root, "full_name", "string")
            for repo_id, root in roots.items()
        }
        for repo_id, name in repo_names:
            if api_ids[repo_id] is not None:
                canonical_id = canonical_ids.setdefault(api_ids[repo_id], repo_id)
                rows.append((repo_id, canonical_id, "id", current_names[canonical_id]))
                for alias in (normalize(name), normalize(current_names[repo_id])):
                    aliases[alias] = min(canonical_id, aliases.get(alias, canonical_id))
        for repo_id, name in repo_names:
            if api_ids[repo_id] is None and normalize(name) in aliases:
                rows.append(
                    (
                        repo_id,
                        aliases[normalize(name)],
                        "name",
                        current_names[aliases[normalize(name)]],
                    )
                )
            elif api_ids[repo_id] is None:
                rows.append(
                    (
                        repo_id,
                        unmatched_ids.setdefault(normalize(name), repo_id),
                        "none",
                        None,
                    )
                )
        entry_counts = Counter(row[1] for row in rows)
        columns = "repo_id canonical_id matched_by current_name num_entries"
        return table(columns, [(*row, entry_counts[row[1]]) for row in rows])

    @staticmethod
    def _fields(root):
        return [(key, root[key]) for key in ALLOWED_KEYS if key in root]

    @staticmethod
    def _is_url(field):
        return kind(field[1]) == "str" and "http" in field[1]

    def select_keys(self):
        rows = [
            (repo_id, pos, key, kind(value), format_scalar(value))
            for repo_id, root in self._roots()
            for pos, (key, value) in enumerate(self._fields(root))
        ]
        return table("repo_id pos key dtype value", rows)

    def order_url_fields(self):
        rows = [
            (
                repo_id,
                pos,
                key,
                kind(value),
                format_scalar(value),
                self._is_url((key, value)),
            )
            for repo_id, root in self._roots()
            for pos, (key, value) in enumerate(
                sorted(self._fields(root), key=self._is_url)
            )
        ]
        return table("repo_id pos key dtype value is_url", rows)

    def select_nested_keys(self):
        selected_paths = {tuple(key.split(".")) for key in NESTED_KEYS}
        rows = [
            (repo_id, format_path(segments), kind(value), format_scalar(value))
            for repo_id, root in self._roots()
            for segments, value in walk_nodes(root, 1)
            if segments in selected_paths
        ]
        return table("repo_id key dtype value", rows)

    def flag_link_fields(self):
        rows = [
            (repo_id, key, is_api_url(value), has_braces(value))
            for repo_id, root in self._roots()
            for key, value in root.items()
        ]
        return table("repo_id key is_api_url is_template_url", rows)

    @staticmethod
    def _flatten(url, body, max_depth, predicate=lambda segments, value: True):
        rows = [
            (
                url,
                i,
                format_path(segments),
                format_path(segments[-1:]),
                kind(v),
                format_scalar(v),
                scalar_preview(v),
                len(segments) - 1,
            )
            for i, (segments, v) in enumerate(walk_nodes(body, max_depth))
            if predicate(segments, v)
        ]
        return table("url row_index path key dtype value example_value depth", rows)

    def flatten_json(self, max_depth=3):
        return [
            row
            for item in self._bodies().items()
            for row in self._flatten(*item, max_depth)
        ]

    def strip_identifiers(self):
        def should_keep(segments, value):
            keys = set(map(str, segments)) - set(FEATURE_LINKS)
            is_stripped = any(
                key in STRIPPED_KEYS or key.endswith("_url") for key in keys
            )
            return not is_stripped and not (is_api_url(value) and has_braces(value))

        rows = [
            row
            for item in self._bodies().items()
            for row in self._flatten(*item, 3, should_keep)
        ]
        return drop_columns(rows, "example_value")

    def _walk(self, max_depth):
        seeds = [
            (repo_id, dict(sorted(self._fields(root), key=self._is_url)), set())
            for repo_id, root in self._roots()
        ]
        return self._walk_from(seeds, max_depth, "repo_id")

    def custom_walk(self):
        values = [value for _, root in self._roots() for _, value in self._fields(root)]
        visited = {*filter(can_follow, values), *self.urls.values()}
        seeds = []
        for url, body in self._bodies().items():
            if kind(body) == "dict":
                fields = [
                    (key, body[key]) for key in OTHER_DOCUMENT_KEYS if key in body
                ]
                body = dict(sorted(fields, key=self._is_url))
            if url not in visited:
                seeds.append((url, body, visited | {url}))
        rows = self._walk_from(seeds, 2, "start_url", parent=("doc",))[0]
        return [row for row in rows if row["path"] not in OTHER_DOCUMENT_PRUNED_PATHS]

    def _walk_from(self, seeds, max_depth, key_column, parent=()):
        """Traverse each seed depth-first with a stack and return the path rows and error log."""
        rows, errors = [], []
        bodies = self._bodies()
        for seed_id, document, visited in seeds:
            seed_rows = []
            stack = [
                ((*parent, segment), value, 0)
                for segment, value in iter_children(document)
            ][::-1]
            while stack:
                segments, value, depth = stack.pop()
                path = format_path(segments)
                preview = scalar_preview(value)
                node = (
                    format_path(segments[-1:]),
                    kind(value),
                    preview,
                    is_api_url(value),
                )
                seed_rows.append((path, *node, None, None, depth))
                if depth == max_depth:
                    continue
                if can_follow(value) and value not in visited:
                    visited.add(value)
                    if value in bodies:
                        segments, value = (*segments, "__api__"), bodies[value]
                        marker = (
                            "__api_fetch__",
                            kind(value),
                            preview,
                            True,
                            "success",
                            None,
                        )
                    else:
                        error = self._problem(value)
                        errors.append((seed_id, path, value, *error, depth))
                        message = ": ".join(error)
                        marker = (
                            "__api_error__",
                            "error",
                            preview,
                            True,
                            "failed",
                            message,
                        )
                    seed_rows.append((f"{path}.{marker[0]}", *marker, depth))
                stack += [
                    ((*segments, s), child, depth + 1)
                    for s, child in iter_children(value)
                ][::-1]
            rows += [
                (seed_id, row_index, *row) for row_index, row in enumerate(seed_rows)
            ]
        columns = (
            "path key dtype example_value is_api_url fetch_status error_message depth"
        )
        return (
            table(f"{key_column} row_index {columns}", rows),
            table(f"{key_column} path url error_type error_message depth", errors),
        )

    def _problem(self, url):
        response = self.responses.get(url) or {}
        error_type = outcome(response or None)
        default_message = {
            "MissingResponse": "no response has landed for this URL",
            "HTTPError": f"the server answered with status {response.get('status_code')}",
            "JSONDecodeError": "the body is not one complete JSON value",
        }.get(error_type, "the request did not complete")
        return error_type, response.get("error_message") or default_message

    def walk_export(self, max_depth=1):
        return self._walk(max_depth)[0]

    def walk_error_log(self, max_depth=1):
        return self._walk(max_depth)[1]

    def deep_walk(self, max_depth=3):
        return self.walk_export(max_depth)

    def pruned_path_export(self):
        return [row for row in self.walk_export() if row["path"] not in PRUNED_PATHS]

    def drop_endpoints(self):
        rows = self.pruned_path_export()
        non_api_rows = [
            row for row in rows if not row["is_api_url"] and ".__api" not in row["path"]
        ]
        return drop_columns(non_api_rows, "is_api_url", "fetch_status", "error_message")

    @property
    def refreshed(self):
        """A copy of this crawl with its refetches upserted into the responses."""
        crawl = SlowCrawl(self.folder)
        crawl.responses = {row["url"]: row for row in self.response_upsert()}
        return crawl

    def walk_refresh(self):
        return self.refreshed.walk_export()

    def collection_run(self):
        fields = self.order_url_fields()
        tables = [
            [row for row in fields if not row["is_url"]],
            [row for row in fields if row["is_url"]],
            *self._walk(1),
            self.pruned_path_export(),
        ]
        counts = [Counter(row["repo_id"] for row in rows) for rows in tables]
        rows = [
            (
                root["repo_id"],
                root["outcome"],
                *[count[root["repo_id"]] for count in counts],
            )
            for root in self.repo_documents()
        ]
        count_columns = (
            "num_plain_fields num_url_fields num_rows num_errors num_kept_rows"
        )
        return table(f"repo_id root_outcome {count_columns}", rows)

    def classify_paths(self):
        def classify(path, key, depth):
            root_key = re.split(r"[.\[]", path)[0]
            if root_key in AUDIENCE_LINKS:
                return "audience", "drop"
            in_actor = re.match(r"events_url\.__api__\[\d+]\.actor[.\[]", path + ".")
            if key in IDENTIFIER_KEYS or in_actor:
                return "identifier", "drop"
            is_link = ("_" + key).endswith("_url") and not (
                depth == 0 and key in FEATURE_LINKS
            )
            if (
                root_key in ("html_url", "homepage")
                or path.count(".__api") > 1
                or is_link
            ):
                return "link", "drop"
            if root_key in FEATURE_LINKS:
                return root_key.removesuffix("_url"), "aggregate"
            matches = [
                (group, "keep") for group, paths in KEPT_GROUPS.items() if path in paths
            ]
            return matches[0] if matches else ("other", "drop")

        rows = [
            (
                r["repo_id"],
                r["row_index"],
                r["path"],
                *classify(r["path"], r["key"], r["depth"]),
            )
            for r in self.deep_walk()
        ]
        return table("repo_id row_index path data_group action", rows)

    @staticmethod
    def _flat_repo(repo_id, get_field):
        return {"repo_id": repo_id} | {
            path.replace(".", "_"): get_field(path) for path in REPO_FIELD_TYPES
        }

    def ingest_repos(self):
        return [
            self._flat_repo(
                repo_id,
                lambda path, root=root: typed(root, path, REPO_FIELD_TYPES[path]),
            )
            for repo_id, root in self._roots()
        ]

    def _elements(self, name):
        field_specs = {
            column: spec
            for column, spec in ELEMENT_FIELDS[name].items()
            if spec[1] != "json"
        }
        return [
            {"repo_id": repo_id, "pos": pos}
            | {column: typed(item, *spec) for column, spec in field_specs.items()}
            for repo_id, root in self._roots()
            for pos, item in enumerate(self._endpoint(root, name) or [])
        ]

    def ingest_contributors(self):
        return self._elements("contributors")

    def ingest_tags(self):
        return self._elements("tags")

    def ingest_events(self):
        return self._elements("events")

    def ingest_deployments(self):
        return self._elements("deployments")

    def ingest_languages(self):
        rows = [
            (repo_id, language, typed(num_bytes, "", "bigint"))
            for repo_id, root in self._roots()
            for language, num_bytes in iter_children(self._endpoint(root, "languages"))
        ]
        return table("repo_id language bytes", rows)

    def response_upsert(self):
        rows = []
        for url, attempts in self.attempts.items():
            selected = (
                [row for row in attempts if outcome(row) == "success"] or attempts
            )[-1]
            action = "kept" if selected["fetch_id"] == float("-inf") else "updated"
            record = {column: selected[column] for column in RESPONSE_SCHEMA}
            rows.append(
                record | {"action": action if url in self.responses else "inserted"}
            )
        return rows

    def repo_upsert(self):
        def get_field(row, path):
            parent, _, child = path.partition(".")
            return (row[parent] or {}).get(child) if child else row[parent]

        repos_by_id = {
            row["repo_id"]: self._flat_repo(
                row["repo_id"], lambda path, row=row: get_field(row, path)
            )
            | {"action": "kept"}
            for row in load(self.folder, "repos")
        }
        for incoming in self.ingest_repos():
            existing = repos_by_id.get(incoming["repo_id"], {})
            has_timestamps = existing.get("updated_at") and incoming["updated_at"]
            if not (has_timestamps and incoming["updated_at"] < existing["updated_at"]):
                repos_by_id[incoming["repo_id"]] = incoming | {
                    "action": "updated" if existing else "inserted"
                }
        return list(repos_by_id.values())

    def event_page_merge(self):
        rows = []
        for repo_id, root in self._roots():
            occurrences_by_id = defaultdict(list)
            for page in self.attempts.get(typed(root, "events_url", "string"), []):
                items = reversed(parse_response_body(page, "list") or [])
                for event_id, item in {
                    typed(item, "id", "string"): item for item in items
                }.items():
                    occurrences_by_id[event_id].append((page["fetched_at"], item))
            occurrences_by_id.pop(None, None)
            for event_id, occurrences in occurrences_by_id.items():
                last_seen, item = occurrences[-1]
                event_fields = typed(item, "type", "string"), typed(
                    item, "created_at", "timestamp"
                )
                history = occurrences[0][0], last_seen, len(occurrences)
                rows.append((repo_id, event_id, *event_fields, *history))
        return table(
            "repo_id event_id type created_at first_seen_at last_seen_at num_pages",
            rows,
        )

    def root_field_changes(self):
        rows = []
        for repo_id, url in self.urls.items():
            versions = [
                (
                    row["fetched_at"],
                    {key: (kind(v), format_scalar(v)) for key, v in self._fields(root)},
                )
                for row in self.attempts.get(url, [])
                if (root := parse_response_body(row, "dict")) is not None
            ]
            for version, ((_, old), (fetched_at, new)) in enumerate(
                pairwise(versions), start=1
            ):
                for key in {key for key, _ in old.items() ^ new.items()}:
                    change = (
                        "added"
                        if key not in old
                        else "changed" if key in new else "removed"
                    )
                    values = [
                        snapshot.get(key, (None, None))[1] for snapshot in (old, new)
                    ]
                    rows.append((repo_id, version, key, change, *values, fetched_at))
        return table("repo_id version key change old_value new_value fetched_at", rows)

    def endpoint_schema_profile(self):
        bodies = self._bodies()
        documents = [("root", root) for _, root in self._roots()] + [
            (name, bodies[url])
            for _, root in self._roots()
            for name in ENDPOINTS
            if (url := typed(root, f"{name}_url", "string")) in bodies
        ]
        return profile_schema(
            "endpoint path_pattern dtype num_nodes num_repos presence", documents
        )

    def payload_schema_profile(self):
        events = {
            row["event_id"]: row for row in load(self.folder, "repo_events")
        }.values()
        valid_events = [
            row
            for row in events
            if row["type"] is not None and is_valid(row["payload"])
        ]
        documents = [(row["type"], parse_json(row["payload"])) for row in valid_events]
        return profile_schema(
            "type path_pattern dtype num_nodes num_events presence", documents
        )

    def endpoint_coverage(self):
        roots = [root for _, root in self._roots()]
        rows = []
        for name in ENDPOINTS:
            linked_roots = [
                root
                for root in roots
                if typed(root, f"{name}_url", "string") is not None
            ]
            bodies = [self._endpoint(root, name) for root in linked_roots]
            sizes = [len(body) for body in bodies if body is not None]
            num_full_page = sum(size >= 30 for size in sizes if name != "languages")
            missing_counts = len(roots) - len(linked_roots), len(linked_roots) - len(
                sizes
            )
            rows.append(
                (
                    name,
                    len(roots),
                    *missing_counts,
                    sizes.count(0),
                    sum(map(bool, sizes)),
                    num_full_page,
                )
            )
        count_columns = "num_no_link num_failed num_empty num_filled num_full_page"
        return table(f"endpoint num_repos {count_columns}", rows)

    def link_frontier(self):
        first_locations = {}
        for repo_id, root in self._roots():
            for segments, value in walk_nodes(root, 1):
                if can_follow(value) and value not in self.responses:
                    first_locations.setdefault(
                        (repo_id, value), (format_path(segments), len(segments) - 1)
                    )
        return table(
            "repo_id url path depth",
            [(*key, *location) for key, location in first_locations.items()],
        )

    def refetch_queue(self):
        required_urls = set(self.urls.items()) | {
            (repo_id, value)
            for repo_id, root in self._roots()
            for _, value in self._fields(root)
            if can_follow(value)
        }
        rows = []
        for url, num_repos in Counter(url for _, url in required_urls).items():
            attempts = self.attempts.get(url, [])
            if "success" not in map(outcome, attempts):
                last_attempt = attempts[-1] if attempts else {}
                result = (
                    outcome(last_attempt or None),
                    last_attempt.get("status_code"),
                    last_attempt.get("fetched_at"),
                )
                rows.append((url, num_repos, len(attempts), *result))
        last_attempt_columns = "last_outcome last_status_code last_fetched_at"
        return table(f"url num_repos num_attempts {last_attempt_columns}", rows)

    def _links(self):
        return {
            url: {value for _, value in walk_nodes(body) if can_follow(value)}
            for url, body in self._bodies().items()
        }

    def link_distances(self):
        links = self._links()
        hops = dict.fromkeys(self.urls.values(), 0)
        queue = deque(hops)
        while queue:
            url = queue.popleft()
            for target in links.get(url, set()):
                if target not in hops:
                    hops[target] = hops[url] + 1
                    queue.append(target)
        rows = [
            (url, count, outcome(self.responses.get(url)))
            for url, count in hops.items()
        ]
        return table("url hops outcome", rows)

    def approx_shared_links(self):
        links = self._links()
        counts = Counter(url for targets in links.values() for url in targets)
        frequent_links = [
            (url, count) for url, count in counts.items() if 100 * count >= len(links)
        ]
        return table("url num_responses", frequent_links)

    def _refetches(self):
        return [
            row
            for rows in self.attempts.values()
            for row in rows
            if row["fetch_id"] >= 0
        ]

    def stream_flatten_responses(self):
        rows = [
            {"fetch_id": fetch["fetch_id"], **row}
            for fetch in self._refetches()
            if outcome(fetch) == "success"
            for row in self._flatten(fetch["url"], parse_json(fetch["body"]), 1)
        ]
        return drop_columns(rows, "example_value")

    def stream_latest_popularity(self):
        latest_by_url = {
            row["url"]: row
            for row in self._refetches()
            if parse_response_body(row, "dict") is not None
        }
        rows = []
        for repo_id, url in self.urls.items():
            if url in latest_by_url:
                root = parse_response_body(latest_by_url[url], "dict")
                stars = typed(root, "stargazers_count", "bigint")
                subscribers = typed(root, "subscribers_count", "bigint")
                ratio = (
                    subscribers / stars if stars and subscribers is not None else None
                )
                rows.append(
                    (
                        repo_id,
                        latest_by_url[url]["fetched_at"],
                        stars,
                        subscribers,
                        ratio,
                    )
                )
        metric_columns = "stargazers_count subscribers_count subscribers_to_stars_ratio"
        return table(f"repo_id fetched_at {metric_columns}", rows)

    def stream_fetch_failures(self):
        fetches_by_hour = defaultdict(list)
        for row in self._refetches():
            fetches_by_hour[
                row["fetched_at"].replace(minute=0, second=0, microsecond=0)
            ].append(row)
        rows = []
        for hour, fetches in fetches_by_hour.items():
            num_failed = sum(outcome(row) != "success" for row in fetches)
            num_refused = sum(row["status_code"] in (403, 429) for row in fetches)
            rows.append(
                (hour, len(fetches), num_failed, num_refused, num_failed / len(fetches))
            )
        return table(
            "hour_start num_fetches num_failed num_refused failure_ratio", rows
        )
