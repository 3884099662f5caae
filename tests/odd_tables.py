"""Generate small versions of all input tables with nulls, duplicates, edge-case IDs and hot keys.

All data, including the malformed CSV and JSON lines, is synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from starcast.functions.business import PARKING_KEY, PRICE_KEY, WEEKDAYS
from starcast.operators.features import FLAG_ATTRIBUTES, USER_FIELDS
from tests.support import write_table

EDGE_CASE_IDS = [
    "same",
    "Same",
    " same ",
    "a,b",
    'say "hi"',
    "é",
    "～",
    "😀",
    "",
    "#1",
    "a\\b",
]
USERS = EDGE_CASE_IDS + [f"u{i}" for i in range(60)]
BUSINESSES = EDGE_CASE_IDS + [f"b{i}" for i in range(30)]
TIMES = [
    "10:0-22:0",
    "8:30-19:0",
    "18:0-2:0",
    "0:0-0:0",
    "9:0-24:0",
    "9-17",
    " 9:0-1:0",
    None,
]
CATEGORIES = ["Bars, Cafes", "Bars,Bars,", "bars", " Shops , ,Cafes", "", None]
# City centres as (latitude, longitude), including one on the antimeridian and one near the North Pole.
CENTRES = [(48.0, 11.0), (0.0, 180.0), (89.996, 0.0)]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def or_null(self, value):
        return None if self.random.random() < 0.06 else value

    def skewed(
        self, ids: list[str], hot_key: str, hot_key_fraction: float
    ) -> str | None:
        return self.or_null(
            hot_key if self.random.random() < hot_key_fraction else self.pick(*ids)
        )

    def rating(self, user_ids=USERS, business_ids=BUSINESSES) -> dict:
        return {
            "user_id": self.skewed(user_ids, "u0", 0.15),
            "business_id": self.skewed(business_ids, "b0", 0.3),
            "stars": self.or_null(self.pick(1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0)),
        }

    def count(self) -> int | None:
        return self.or_null(self.random.randint(-1, 6))

    def instant(self) -> datetime | None:
        return self.or_null(
            datetime(2024, 1, 1) + timedelta(hours=12 * self.random.randint(0, 9))
        )

    def user(self) -> dict:
        row = {field: self.count() for field in USER_FIELDS}
        average_stars = self.or_null(round(self.random.uniform(1, 5), 2))
        return row | {
            "user_id": self.pick(*USERS),
            "average_stars": average_stars,
            "compliment_list": 3,
        }

    def business(self) -> dict:
        latitude, longitude = (
            coord + self.random.uniform(-0.008, 0.008) for coord in self.pick(*CENTRES)
        )
        flag_values = ("True", "True", "False", "true", "True ", "None", "", None)
        attributes = {
            key: self.pick(*flag_values)
            for key in FLAG_ATTRIBUTES.values()
            if self.pick(0, 1)
        }
        attributes[PRICE_KEY] = self.pick(
            "1", " 3 ", "-2", "2.5", "$$", "99999999999", "", None
        )
        attributes[PARKING_KEY] = self.pick(
            "{'lot': True, 'street': True}", "True", "true", None
        )
        hours = {day: self.pick(*TIMES) for day in WEEKDAYS if self.pick(0, 1, 1)}
        return {
            "business_id": self.pick(*BUSINESSES),
            "city": self.or_null(
                self.pick("Oakford", "Oakford", "Oakford", "OAKFORD", "Élan", "")
            ),
            "review_count": self.count(),
            "stars": self.or_null(self.random.randint(2, 10) / 2),
            "is_open": self.or_null(self.pick(0, 1, 1, 1)),
            "latitude": self.or_null(latitude),
            "longitude": self.or_null((longitude + 180) % 360 - 180),
            "attributes": self.or_null(self.pick(attributes, attributes, {})),
            "categories": self.pick(*CATEGORIES),
            "hours": self.or_null(hours),
        }

    def review(self) -> dict:
        votes = {name: self.count() for name in ("useful", "funny", "cool")}
        return self.rating() | votes | {"written_at": self.instant()}

    def tip(self) -> dict:
        return self.rating() | {"likes": self.count(), "written_at": self.instant()}

    def csv_line(self, header: str) -> str:
        buffer = io.StringIO()
        quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            self.rating().values()
        )
        malformed_lines = (
            "",
            "u1;b1;4",
            '"u1,b1,4',
            "u1,b1",
            "u1,b1,NaN",
            "u1,b2, 4 ,more",
            "user,b,stars",
        )
        return self.pick(header, self.pick(*malformed_lines), *[buffer.getvalue()] * 8)

    def json_line(self, record: dict) -> str:
        line = json.dumps(record, default=str, ensure_ascii=self.pick(True, False))
        mistyped_field = {self.pick(*record): self.pick("n/a", 7, {"a": [1]})}
        mistyped_line = json.dumps(record | mistyped_field, default=str)
        malformed_line = self.pick(
            "", "not json", line[:-5], f"[{line}]", f"{line} x", "null"
        )
        return self.pick(malformed_line, mistyped_line, f"  {line} ", *[line] * 6)

    def in_sequence(self, rows: list[dict]) -> list[dict]:
        """Assign increasing sequence numbers with gaps and return the rows in random order."""
        rows = [
            row | {"seq": 7 * i + self.random.randint(0, 6)}
            for i, row in enumerate(rows)
        ]
        return self.random.sample(rows, len(rows))


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    generator = _RowGenerator(seed)
    # Leave some users and businesses without ratings, and add a disconnected component to the rating graph.
    ratings = [generator.rating(USERS[:-8], BUSINESSES[:-10]) for _ in range(450)]
    ratings += [
        {
            "user_id": f"islander{user_index}",
            "business_id": f"island{business_index}",
            "stars": 4.0,
        }
        for user_index in range(3)
        for business_index in range(2)
    ]
    updates = generator.in_sequence(
        [generator.rating() | {"rated_at": generator.instant()} for _ in range(70)]
    )
    headers = {"a.csv": "user_id,business_id,stars", "b.csv": "user,b,stars"}
    csv_lines = [
        {"feed": feed, "file_name": file_name, "line_text": line}
        for feed in ("train", "pairs", "other")
        for file_name, header in headers.items()
        for line in [header] + [generator.csv_line(header) for _ in range(120)]
    ]
    record_factories = {
        "user": generator.user,
        "business": generator.business,
        "review": generator.review,
        "tip": generator.tip,
    }
    json_lines = [
        {
            "feed": feed,
            "file_name": generator.pick("a.json", "b.json"),
            "line_text": generator.json_line(make_record()),
        }
        for feed, make_record in record_factories.items()
        for _ in range(120)
    ]
    tables = {
        "ratings": ratings,
        "candidate_pairs": [generator.rating() for _ in range(220)],
        "user_profiles": [generator.user() for _ in range(160)],
        "businesses": [generator.business() for _ in range(110)],
        "reviews": [generator.review() for _ in range(200)],
        "tips": [generator.tip() for _ in range(60)],
        "csv_lines": csv_lines,
        "json_lines": json_lines,
    }
    for name, rows in tables.items():
        write_table(data_dir, name, generator.in_sequence(rows))
    write_table(data_dir, "rating_updates", updates + updates[:12])
