"""Small synthetic tables with a high density of edge cases.

They cover nulls and blanks, name collisions, dangling foreign keys, duplicates, ties, hot keys,
late-arriving rows, and timestamps on a boundary or one microsecond either side of it.
"""

import math
import random
from datetime import datetime, timedelta

from tests.tables import NOW, MICROSECOND, ago, make_request, spec

EDGE_CASE_NAMES = [
    None,
    "",
    "a",
    "a/b",
    "b/c",
    "c",
    "A",
    " a",
    "é",
    "é",
    "～",
    "😀",
    'x"\\\n\r{} 1',
]
BOUNDARY_TIMESTAMPS = [
    *(ago(hours=hours) for hours in (1, 24, 48, 72, 7 * 24, 30 * 24)),
    datetime(2024, 5, 2, 15),
    datetime(2024, 5, 2),
    datetime(2024, 5, 1),
    datetime(2024, 4, 29),
    datetime(2024, 4, 1),
    datetime(2024, 3, 31, 2, 30),
]
DURATIONS = [None, -2, 0, 0.5, 0.500001, 1, 5, 5.000001, 60, 60.000001, 3600, 9000]
UNNORMALIZED_BOUNDS = [5, None, 1, math.inf, 5, math.nan, 0, -0.0]
WORKBOOKS = [
    ("p", None),
    ("p", ""),
    ("", "a"),
    (None, "a"),
    *zip(EDGE_CASE_NAMES, EDGE_CASE_NAMES),
]
SHEETS = [None, "", "w/a", "W/A", "w/b", "w/c", "w/d", "w/e", "w/f"]


class _RowGenerator(random.Random):
    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def time(self) -> datetime:
        if self.random() < 0.4:
            return (
                self.choice(BOUNDARY_TIMESTAMPS)
                + self.choice([-1, 0, 0, 1]) * MICROSECOND
            )
        return ago(days=self.choice([2, 8, 40]) * self.random())

    def stored(self, event_time: datetime) -> datetime:
        hour = timedelta(hours=1)
        return min(
            NOW,
            event_time
            + self.choice([*[0 * hour] * 4, hour, hour + MICROSECOND, 70 * hour]),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 20) + [self.choice(rows)] * 20
        self.shuffle(rows)
        return rows

    def event(self) -> dict:
        ids = [None, *range(1, len(EDGE_CASE_NAMES) + 4)]
        created_at = (
            self.time() if self.random() < 0.97 else ago(hours=-self.choice([1, 900]))
        )
        colliding_keys = [(4, 6, 3), (3, 5, 3), (1, 3, 3), (2, 3, 3), (None, 3, 3)]
        random_keys = [tuple(self.choices(ids, k=3)) for _ in range(8)]
        project_id, workbook_id, view_id = self.hot(
            (3, 3, 3), colliding_keys + random_keys
        )
        return {
            "created_at": created_at,
            "stored_at": self.stored(created_at),
            "hist_actor_user_id": self.hot(1, [None, None, None, *range(-1, 25)]),
            "hist_project_id": project_id,
            "hist_workbook_id": workbook_id,
            "hist_view_id": view_id,
        }

    def session(self, session_id: str | None, n_requests: int) -> list[dict]:
        user_ids = self.choices([None, *range(1, 70)], k=self.choice([1, 1, 2, 4]))
        durations = [None] if self.random() < 0.1 else DURATIONS
        created_at, rows = self.time(), []
        for _ in range(n_requests):
            seconds = self.choice(durations)
            if seconds and self.random() < 0.5:
                seconds = self.expovariate(0.5)
            completed_at = (
                None
                if seconds is None
                else min(NOW, created_at + timedelta(0, seconds))
            )
            rows.append(
                {
                    "action": self.hot(
                        "show", ["bootstrapSession"] * 4 + ["Show", "", None]
                    ),
                    "http_referer": self.choice([None, "", "x"]),
                    "http_user_agent": self.choice([None, "", "x"]),
                    "created_at": created_at,
                    "completed_at": completed_at,
                    "stored_at": self.stored(created_at),
                    "worker": self.hot("n1", ["n2", "N1", "", None]),
                    "vizql_session": session_id,
                    "user_id": self.choice(user_ids),
                    "currentsheet": self.hot("w/a", [*SHEETS, "nowhere"]),
                }
            )
            gap_seconds = self.choice([0, 0, 7, 200, 3599.999999, 3600, 90_000])
            created_at += timedelta(seconds=gap_seconds)
            created_at = created_at if created_at <= NOW else self.time()
        return rows

    def poll_row(self, row_id: int, specs: list[dict]) -> dict:
        metric_spec = self.choice(specs)
        labels = self.choices(
            [None, "", "a", "a/b", EDGE_CASE_NAMES[-1]],
            k=len(metric_spec["label_names"]),
        )
        non_finite = [None, math.nan, math.inf, -math.inf]
        return {
            "row_id": row_id,
            "polled_at": ago(
                minutes=self.choice([0, 5, 10, 11, 25, 40, 940, 941, 3000, 5000])
            ),
            "metric": self.choice(
                [metric_spec["metric"]] * 12 + [None, metric_spec["metric"].upper()]
            ),
            "label_values": self.choice([labels] * 12 + [None, [*labels, "extra"]]),
            "reading": self.choice(
                [*non_finite, -1.5, 0.0, 0.0, 0.1, *map(float, range(1, 12))]
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    name_rows = [{"name": name} for name in [*EDGE_CASE_NAMES, "a", "c"]]
    session_sizes = {"hot": 200, None: 60, "": 10, "HOT": 5}
    session_sizes |= {f"s{i}": gen.randint(1, 8) for i in range(70)}
    requests = [
        row for name, size in session_sizes.items() for row in gen.session(name, size)
    ]
    requests += [
        make_request(ago(hours=2 + n // 3), 1, f"brief{n}", user_id=None)
        for n in range(30)
    ]
    requests.append(
        make_request(NOW, 0, "stored after the last event", stored_at=NOW + MICROSECOND)
    )
    specs = [
        spec(
            "level", "gauge", ["x", "y"], help_text='Two\nlines, "quoted" \\ slashed.'
        ),
        spec("alone", "gauge"),
        spec("runs_total", "counter", ["x"]),
        spec("all_total", "counter"),
        spec("wait", "histogram", ["x"], bucket_bounds=UNNORMALIZED_BOUNDS),
        spec("unbounded", "histogram"),
        spec("other", "summary", ["x"]),
    ]
    return {
        "historical_events": gen.with_copies([gen.event() for _ in range(600)]),
        "http_requests": gen.with_copies(requests),
        "hist_projects": name_rows,
        "hist_workbooks": name_rows,
        "hist_views": name_rows,
        "site_users": [
            {
                "name": gen.choice(EDGE_CASE_NAMES),
                "licensing_role_name": gen.choice(EDGE_CASE_NAMES[:4]),
                "domain_name": gen.choice(EDGE_CASE_NAMES[:3]),
            }
            for _ in range(60)
        ],
        "site_workbooks": [
            {
                "name": name,
                "project_name": project,
                "size": gen.choice([None, -1, 0, 3 << 30]),
                "updated_at": (ago(days=7), ago(days=1), None, NOW)[i % 4],
            }
            for i, (project, name) in enumerate(WORKBOOKS)
        ],
        "site_views": [
            {
                "name": gen.choice(EDGE_CASE_NAMES[:3] + EDGE_CASE_NAMES[-1:]),
                "view_url": view_url,
                "workbook_id": gen.choice([None, 1, 1, 2, 2, 3, 4, 8, 17, 99]),
            }
            for view_url in SHEETS * 3
        ],
        "metric_specs": specs,
        "poll_rows": gen.with_copies(
            [gen.poll_row(row_id, specs) for row_id in range(500)]
        ),
    }
