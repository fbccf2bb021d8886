"""Generate small input tables with a high proportion of edge cases.

All names, accounts and documents are synthetic, and the malformed JSON is intentional. Values
are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from forgepulse.settings import API_PREFIX, ENDPOINTS
from forgepulse.sources.schemas import (
    ROOT_COUNT_FIELDS,
    ROOT_FLAG_FIELDS,
    ROOT_TIMESTAMP_FIELDS,
)
from tests.support import parse_utc, write_landing_tables

BOUNDARY_DATES = [
    "2025-11-01",
    "2025-12-29",
    "2026-01-01",
    "2026-02-01",
    "2026-03-30",
    "2026-04-01",
]
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    timedelta(minutes=20),
    timedelta(hours=-30),
    timedelta(hours=24),
]
TIMESTAMPS = [parse_utc(day) + offset for day in BOUNDARY_DATES for offset in OFFSETS]

TAG_NAMES = [
    *"v1.2.3 1.2.3 v1.10.0 v1.9.0 v01.002.3 V1.2.3 v1.2 v2.0.0rc1 v2.0.0-BETA.1 v1.2.3+b7".split(),
    *"arcade dev pkg@v1.2.3 érc v١.٢.٣".split(),
    *["v99999999999999999999.1.0", "v1.99999999999999999999.0"],
    *["v3.0.99999999999999999999", "v1.2.3\n", " v1.2.3", "", "main", None],
]
LANGUAGES = [
    "Python",
    "python",
    "C",
    "C++",
    "Shell",
    "Dockerfile",
    "XSLT",
    "HTML ",
    "Ñ",
    "Meson",
]
EVENT_TYPES = [
    *["IssuesEvent", "IssueCommentEvent", "PullRequestEvent", "PushEvent"] * 3,
    *["WatchEvent", "ForkEvent", "pushevent", None],
]

# Stored as raw JSON text to control exactly how each value is serialized.
JSON_SCALARS = [
    *"0 -0 7 1.0 1.50 1e3 -2.5E-7 9223372036854775807 9223372036854775808 true false null".split(),
    "123456789012345678901234567890123456789012345",
    *[
        '""',
        '" "',
        '"7"',
        '"true:"',
        '":"',
        '"[1]"',
        '"{}"',
        '"null"',
        '"\\\\"',
        '"\\""',
        '"#x"',
    ],
    *['"a,b\\r\\nc\\rd\\n"', '"\\u0031\\/\\ud83d\\ude80 팀"', '"\\u0000x"'],
    *['"see httpd"', '"HTTP"'],
    *[
        '"2026-03-01T12:00:00Z"',
        '"2026-02-30T12:00:00Z"',
        '"2026-03-01T24:00:00Z"',
        '"2026-03-01"',
    ],
    json.dumps("🚀" * 130 + "http"),
]
JSON_KEYS = ["", *'a a.b b A [0] id url login x_url tags_url actor : q" 42'.split()]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    '{"a": 1',
    "{} x",
    *"<html> [1,] {}{} 1,2 [1]] NaN {'a':1}".split(),
]


def write(output_dir: Path, seed: int = 7) -> str:
    random = Random(seed)
    return write_landing_tables(
        output_dir, **_CrawlGenerator(random).tables(), **_generate_archive(random)
    )


def _format_json_object(members: dict[str, str], whitespace: str = "") -> str:
    pairs = [
        f"{json.dumps(key)}{whitespace}:{whitespace}{value}"
        for key, value in members.items()
    ]
    joined_pairs = f",{whitespace}".join(pairs)
    return f"{whitespace}{{{joined_pairs}{whitespace}}}"


class _CrawlGenerator:
    """Generate randomly linked documents, using a small URL pool so that traversals overlap."""

    def __init__(self, random: Random) -> None:
        self.random = random
        self.names = [f"made-up/r{number}" for number in range(24)] + [
            "deeper/still/r",
            "pad/r ",
        ]
        self.roots = [f"{API_PREFIX}repos/{name}" for name in self.names]
        self.lists = {
            name: [f"{API_PREFIX}{name}/{n}" for n in range(8)] for name in ENDPOINTS
        }
        self.others = [f"{API_PREFIX}things/{n}" for n in range(16)] + [
            API_PREFIX + "x" * 150
        ]

    def tables(self) -> dict[str, list[dict]]:
        random = self.random
        urls = self.roots + sum(self.lists.values(), []) + self.others
        refetch_urls = urls + self.roots[:3] * 10 + self.lists["events"] * 3
        refetches = [
            {"fetch_id": n, **self.response(random.choice(refetch_urls))}
            for n in range(90)
        ]
        names = [*self.names, self.names[0], "made-up/absent"]
        return {
            "repo_names": [
                {"repo_id": n, "full_name": name} for n, name in enumerate(names)
            ],
            "api_responses": [
                self.response(url) for url in urls if random.random() < 0.93
            ],
            "api_refetches": refetches + random.choices(refetches, k=20),
        }

    def response(self, url: str) -> dict:
        random = self.random
        row = {
            "url": url,
            "body": self.body(url),
            "fetched_at": random.choice(TIMESTAMPS[-12:]),
        }
        error_cases = [
            {
                "status_code": random.choice([400, 403, 429, 502]),
                "error_message": ' "no",\r\nway ',
            },
            {"status_code": 404},
            {"status_code": None, "error_type": "ReadTimeout"},
            {
                "status_code": 500,
                "error_type": "ConnectionError",
                "error_message": "reset",
            },
            {"body": random.choice(MALFORMED_BODIES)},
            {"body": random.choice(MALFORMED_BODIES)},
            {"body": f"\n{self.value(1)} "},
        ]
        status = {"status_code": random.choice([200, 200, 399, None])}
        return (
            row
            | status
            | (random.choice(error_cases) if random.random() < 0.25 else {})
        )

    def body(self, url: str) -> str:
        if url in self.roots:
            return self.root()
        if url in self.lists["languages"]:
            return _format_json_object(
                {name: self.typed("12") for name in self.some(LANGUAGES, 4)}
            )
        if url in self.others:
            return self.container(3)
        size = self.random.choice([0, 2, 3, 5, 30])
        return "[" + ",".join(self.typed(self.element()) for _ in range(size)) + "]"

    def root(self) -> str:
        random = self.random
        links = {name: random.choice(urls) for name, urls in self.lists.items()}
        members = {f"{name}_url": json.dumps(url) for name, url in links.items()}
        members |= {name: str(random.randrange(3)) for name in ROOT_COUNT_FIELDS}
        members |= {name: random.choice(["true", "false"]) for name in ROOT_FLAG_FIELDS}
        members |= {
            name: f'"{random.choice(BOUNDARY_DATES)}T00:00:00Z"'
            for name in ROOT_TIMESTAMP_FIELDS
        }
        members |= {
            name: self.link() for name in ("homepage", "html_url", "commits_url", "url")
        }
        members |= {
            "full_name": '"made-up/inner"',
            "owner": _format_json_object(
                {"login": self.typed('"ann"'), "type": "null", "url": self.link()}
            ),
            "license": _format_json_object({"key": self.typed('"open-1"')}),
            "owner.login": '"literal"',
            "Fork": "1",
            "Owner": _format_json_object({"login": '"other"'}),
            "extra": self.container(7),
        }
        sampled_keys = [
            key
            for key in random.sample(list(members), len(members))
            if random.random() < 0.9
        ]
        whitespace = random.choice(["", "\n\t "])
        return _format_json_object(
            {key: self.typed(members[key]) for key in sampled_keys}, whitespace
        )

    def element(self) -> str:
        random = self.random
        members = {
            "id": random.choice(["3", '"3"', '"4"', '"5"', '"6"']),
            "type": json.dumps(random.choice(EVENT_TYPES)),
            "name": json.dumps(random.choice(TAG_NAMES)),
            "ref": json.dumps(random.choice(TAG_NAMES)),
            "environment": '" live "',
            "contributions": str(random.randrange(4)),
            "created_at": f'"{random.choice(BOUNDARY_DATES)}T00:00:00Z"',
            "commit": _format_json_object({"sha": self.typed('"abc"')}),
            "payload": _format_json_object({"action": self.typed('"opened"')}),
            "actor": _format_json_object({"name": '"someone"', "site": self.link()}),
            "url": self.link(),
        }
        return _format_json_object(
            {key: self.typed(value) for key, value in members.items()}
        )

    def typed(self, default_value: str) -> str:
        return default_value if self.random.random() < 0.85 else self.value(2)

    def some(self, values: list, max_count: int) -> list:
        return self.random.sample(values, self.random.randint(0, max_count))

    def link(self) -> str:
        random = self.random
        url = random.choice(self.others * 3 + self.roots[:4] + self.lists["tags"])
        url_json = json.dumps(url + random.choice([""] * 8 + ["{/id}", "}{", "{"]))
        return random.choice(
            [url_json, url_json, url_json.replace("/", "\\/").replace("h", "\\u0068")]
        )

    def value(self, max_depth: int) -> str:
        random_draw = self.random.random()
        if random_draw < 0.35 and max_depth:
            return self.container(max_depth)
        return self.link() if random_draw < 0.6 else self.random.choice(JSON_SCALARS)

    def container(self, max_depth: int) -> str:
        members = {key: self.value(max_depth - 1) for key in self.some(JSON_KEYS, 5)}
        json_array = f"[{', '.join(members.values())}]"
        return (
            _format_json_object(members) if self.random.random() < 0.6 else json_array
        )


def _generate_archive(random: Random) -> dict[str, list[dict]]:
    choice = random.choice
    known_repo_ids = range(1, 41)
    # Repository 1 is a hot key, 31 to 40 have no activity rows, and 99 is missing from repos.
    active_repo_ids = [*range(1, 31), 99]
    skewed_repo_ids = active_repo_ids + [1] * 15
    nullable_timestamps = [*TIMESTAMPS, None]
    old_timestamps = [parse_utc("2020-01-01"), parse_utc("2025-04-01")] * 15
    owners = [None, {}, {"login": "a", "type": "User"}, {"login": "A", "type": "Org"}]
    labels = [{"name": "x"}, {}, [[[[[[1]]]]]]]
    counts = [None, 0, 1, 1, 2, 5, 19, 100, 10**12]

    def make_repo(repo_id: int) -> dict:
        return {
            "repo_id": repo_id,
            "full_name": f"made-up/r{repo_id}",
            **{
                name: choice(nullable_timestamps + old_timestamps)
                for name in ROOT_TIMESTAMP_FIELDS
            },
            **{name: choice(counts + [3] * 9) for name in ROOT_COUNT_FIELDS},
            **{name: choice([True, False, False, None]) for name in ROOT_FLAG_FIELDS},
            "owner": choice(owners),
            "license": choice([None, {"name": "Nameless"}, {"key": "open-1"}]),
        }

    def make_event(event_id: int) -> dict:
        number = choice([1, 1, 2, 3, "1", 1.0, None])
        payload = json.dumps(
            {
                "action": choice(
                    ["opened", "opened", "closed", "closed", "reopened", "edited", 1]
                ),
                "number": number,
                "issue": choice([{"number": number, "labels": labels}, []]),
                "pull_request": {"merged": choice([True, True, False, "true", None])},
                "head": choice(["abc", "abc", "123", 123, None]),
            }
        )
        invalid_payloads = [*MALFORMED_BODIES, "7", payload + "}"]
        return {
            "event_id": str(event_id),
            "repo_id": choice(skewed_repo_ids),
            "type": choice(EVENT_TYPES),
            "actor_id": choice([1, 2, 3, 4, None]),
            "actor_login": choice(
                ["someone", "someone", "helper[bot]", "[bot]x", None]
            ),
            "payload": payload if random.random() < 0.85 else choice(invalid_payloads),
            "created_at": choice(nullable_timestamps),
            "received_at": choice(TIMESTAMPS),
        }

    def make_deployment(deployment_id: int) -> dict:
        return {
            "deployment_id": deployment_id,
            "repo_id": choice(skewed_repo_ids),
            "ref": choice(TAG_NAMES),
            "sha": choice(["abc", "123", None]),
            "environment": choice(["live", "live", "Live", "(none)", None]),
            "created_at": choice(
                nullable_timestamps + [parse_utc("1969-12-31T23:30:00")]
            ),
            "received_at": choice(TIMESTAMPS),
        }

    contributors = [
        {
            "repo_id": choice(skewed_repo_ids),
            "contributor_id": choice([*range(6), None]),
            "type": choice(["User"] * 6 + ["user", "Bot", None]),
            "contributions": choice(counts),
        }
        for _ in range(300)
    ]
    events = [make_event(event_id) for event_id in range(1200)]
    deployments = [make_deployment(deployment_id) for deployment_id in range(200)]
    return {
        "repos": [make_repo(repo_id) for repo_id in known_repo_ids],
        "repo_contributors": [
            *contributors,
            {"repo_id": 31},
            {"repo_id": 32, "contributions": 0},
        ],
        "repo_languages": [
            {"repo_id": repo_id, "language": language, "bytes": choice(counts)}
            for repo_id in active_repo_ids
            for language in random.sample(LANGUAGES, choice([1, 1, 2, 2, 5, 10]))
        ],
        "repo_tags": [
            {"repo_id": repo_id, "pos": pos, "name": choice(TAG_NAMES)}
            for repo_id in active_repo_ids
            for pos in random.sample(range(40), choice([1, 3, 25]))
        ],
        "repo_events": events + random.choices(events, k=100),
        "repo_deployments": deployments + random.choices(deployments, k=30),
        "endpoint_failures": [
            {
                "repo_id": choice(known_repo_ids),
                "endpoint": choice(ENDPOINTS),
                "failed_at": TIMESTAMPS[0],
            }
            for _ in range(12)
        ]
        * 2,
    }
