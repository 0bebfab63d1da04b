"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON. Ids, timestamps and values have low
cardinality, so duplicates, ties and conflicts are common. The data is also skewed: one athlete
accounts for about half the rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from paceline.schemas import TABLE_SCHEMAS
from tests.builders import make_arrow_table, parse_utc

ATHLETES = (1, 1, 1, 1, 2, 3, 4, 5_000_000_000)
EDGE_TIMES = (
    "1969-12-31 23:59:59.500000",
    "2019-12-20 10:00",
    "2020-01-01 07:59:59",
    "2020-01-01 08:00",
    "2023-01-01 00:00",
    "2023-05-01 00:00",
    "2024-02-29 20:00",
    "2024-11-03 08:30",
    "2025-01-01 00:00",
    "2025-01-01 07:59:59.999999",
    "2025-01-01 08:00",
    "2025-03-09 10:30",
    "2025-04-05 16:15",
    "2025-07-01 06:59:59",
    "2025-07-01 07:00",
    "2025-07-02 00:00",
    "2038-01-19 03:14:08",
)
DISTANCES = (
    None,
    0,
    -250,
    5000,
    5000,
    4321.5,
    "0.000000001",
    "9999.999999999",
    49125,
    700_000,
)
DURATIONS = (None, 0, -5, 1800, 1800, "1800.000000001", 3600, 200_000)
TYPES = ("Run",) * 9 + (
    "run",
    "Run ",
    " RUN ",
    "\tRun",
    "Ride",
    "",
    "(none)",
    "ランニング",
    None,
)
DATES = (None,) * 8 + (
    "",
    "2025-6-20",
    "2025-06-27",
    "2025-07-01",
    "1970-01-01",
    "2099-12-31",
)
MALFORMED_DATES = ("2025-02-29", "2025-06-01\n", "0000-01-01", "２０２５-06-01")
BAD_STATUSES = (None, 302, 401, 429, 599)
BAD_BODIES = (
    None,
    "",
    "null",
    "[1]",
    "[{}, null]",
    '{"id": 1}',
    '[{"id": 1}',
    "[] []",
    "<html>",
)
MISTYPED_FIELDS = (
    {"id": 1.5},
    {"distance": "far"},
    {"start_date": "2025-02-30T00:00:00Z"},
    {"id": []},
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def recent_time(self, step_hours: float = 6):
        steps = self.random.randrange(int(14 * 24 / step_hours))
        return parse_utc("2025-06-20") + timedelta(hours=steps * step_hours)

    def values(self) -> dict:
        start = (
            parse_utc(self.pick(EDGE_TIMES))
            if self.chance(0.4)
            else self.recent_time(0.5)
        )
        return {
            "start_date": None if self.chance(0.05) else start,
            "distance": self.pick(DISTANCES),
            "elapsed_time": self.pick(DURATIONS),
            "moving_time": self.pick(DURATIONS),
            "total_elevation_gain": self.pick((None, 12.5)),
            "activity_type": self.pick(TYPES),
        }

    def activity(self, ids: range) -> dict:
        activity_id = None if self.chance(0.08) else self.pick(ids)
        return {"id": activity_id, "athlete_id": self.pick(ATHLETES), **self.values()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def like(self, activities: list[dict], ids: range) -> dict:
        """Return a copy of an existing activity, or a new one that may reuse an existing id."""
        return dict(self.pick(activities)) if self.chance(0.3) else self.activity(ids)

    def change(self, change_id: int, activities: list[dict]) -> dict:
        row = self.like(activities, range(100, 400))
        return row | {
            "change_id": change_id,
            "id": row["id"] or 0,
            "changed_at": (
                parse_utc("2025-05-31 23:59:59")
                if self.chance(0.2)
                else self.recent_time()
            ),
            "is_deleted": self.chance(0.15),
        }

    def request(self, sync_id: int) -> dict:
        start, end = (
            self.pick(MALFORMED_DATES if self.chance(0.04) else DATES) for _ in "se"
        )
        return {
            "sync_id": sync_id,
            "athlete_id": self.pick((*ATHLETES[1:-1], 9)),
            "requested_at": self.recent_time(),
            "start_date": start,
            "end_date": end,
        }

    def record(self, row: dict) -> dict:
        record = {name: value for name, value in row.items() if not self.chance(0.02)}
        record["type"] = record.pop("activity_type", None)
        record["start_date"] = row["start_date"] and row["start_date"].isoformat()
        if self.chance(0.1):
            record |= {
                "ID": "x",
                "map": {"id": "r1", "distance": [True]},
                "note": '"id": 7},{',
            }
        return record | self.pick(MISTYPED_FIELDS) if self.chance(0.03) else record

    def feed(self, request: dict, api_rows: list[dict]) -> list[dict]:
        last_page = self.pick((1, 2, 2, 2, 3, 4))
        pages = []
        for page_number in range(
            0 if self.chance(0.05) else 1, last_page + self.pick((1, 1, 1, 2))
        ):
            count = 0 if page_number == last_page else self.random.randint(1, 3)
            rows = self.random.choices(api_rows, k=count) * self.pick((1, 1, 1, 1, 2))
            body = json.dumps(
                [self.record(row) for row in rows], indent=self.pick((None, 1))
            )
            delay = timedelta(
                seconds=self.pick((-1, 0, 0, 1.000001, 600, 600.000001, 90_000))
            )
            pages.append(
                {
                    "sync_id": request["sync_id"],
                    "athlete_id": 7 if self.chance(0.05) else request["athlete_id"],
                    "fetched_at": request["requested_at"] + delay,
                    "page": page_number,
                    "http_status": (
                        self.pick(BAD_STATUSES) if self.chance(0.05) else 200
                    ),
                    "body": self.pick(BAD_BODIES) if self.chance(0.05) else body,
                }
            )
        return [page for page in pages if not self.chance(0.04)]

    def tables(self) -> dict[str, list[dict]]:
        activities = [self.activity(range(300)) for _ in range(400)]
        requests = [self.request(sync_id) for sync_id in range(120)]
        api_rows = [self.like(activities, range(280, 340)) for _ in range(90)]
        long_feed_pages = [
            {
                "sync_id": sync_id,
                "athlete_id": 1,
                "fetched_at": parse_utc("2025-06-30"),
                "page": page_number,
            }
            | {
                "http_status": 200,
                "body": "[ ]" if page_number == sync_id - 100 else "[{}]",
            }
            for sync_id in (200, 201)
            for page_number in range(1, 102)
        ]
        goals = [
            {
                "goal_id": goal_id,
                "athlete_id": self.pick((*ATHLETES, 9)),
                "goal_year": self.pick((1969, 2024, 2025, 2038)),
                "activity_type": self.pick(("Run", "run", "Ride")),
                "goal_km": self.pick((None, 0, -1, 5, 2000, "49.125")),
                "set_at": self.recent_time(168),
            }
            for goal_id in range(80)
        ]
        return {
            "activities": self.with_copies(activities) + [activities[1]] * 150,
            "upstream_changes": self.with_copies(
                [self.change(n, activities) for n in range(600)]
            ),
            "sync_requests": requests[5:] + [self.request(200), self.request(201)],
            "raw_pages": self.with_copies(
                [page for request in requests for page in self.feed(request, api_rows)]
                + long_feed_pages
            ),
            "staged_activities": self.with_copies(
                [
                    self.pick(api_rows) | {"created_at": self.recent_time(12)}
                    for _ in range(200)
                ]
            ),
            "athlete_settings": [
                {
                    "athlete_id": 1,
                    "time_zone": "Pacific/Kiritimati",
                    "week_start": "SATURDAY",
                },
                {"athlete_id": 2, "time_zone": "+02:00", "week_start": "sun"},
                {"athlete_id": 3, "time_zone": "ROC", "week_start": " sunday"},
                {"athlete_id": 4, "time_zone": "europe/berlin", "week_start": None},
            ],
            "annual_goals": goals,
        }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    return write_tables(data_dir, _EdgeCaseGenerator(seed).tables())
