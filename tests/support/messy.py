"""Generate a random export with many conflicts and edge cases.

All data here, including the malformed and deliberately corrupted text, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from typing import Any

from daytally.measures import (
    CATEGORIES,
    MEASURE_RANGES,
    RECORD_MEASURE_TYPES,
    SCHEDULES,
)
from daytally.models import CANDIDATES, MODES
from daytally.models.features import get_mode_features
from daytally.sources.schemas import OVERRIDE_FIELDS
from tests.support.rows import NOON, Record, days_ago

USERS = [1, 1, 1, 2, 3, 4, 99]
NAMES = [
    "Read",
    "read",
    "READ",
    "Run",
    "run ",
    "Étude",
    "étude",
    "7",
    "Swim",
    "Cook",
    "",
    "x" * 81,
]
FILE_NAMES = [
    "a.jpg",
    "a.jpg",
    "a_1.jpg",
    "a_2.jpg",
    "a_1_1.jpg",
    "A.JPG",
    "b.c.png",
    "空.heic",
]
BAD_DATES = [
    "2026-09",
    "20260905",
    "2026-02-30",
    "0000-01-01",
    "2026-09-15T08:00",
    " ",
    "٢٠٢٦-1-1",
]
BAD_TIMES = ["24:00", "9:60", "9", "9:00:00", "", "-1:30", "009:00"]
EDGE_CASE_CELLS = [
    "+7",
    ".5",
    "7.",
    "7.5e+00",
    "1E2",
    "-0",
    "-1",
    "1e3",
    "NA",
    "#N/A",
    "",
    None,
    "nan",
]
NON_NUMBERS = [
    "7,5",
    "5d",
    "inf",
    "NAN",
    "1e",
    '"7"',
    "0x10",
    "1_0",
    "a\r\nb",
    "\\",
    ".",
]
SPACES = [
    "",
    "",
    "",
    " ",
    "\t",
    "\n",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]


def generate_messy_tables(
    seed: int, num_commands: int = 900
) -> dict[str, list[Record]]:
    rng = _RandomDataGenerator(seed)
    habits = [
        {
            "habit_id": 3 * index,
            "user_id": user_id,
            "habit_name": name,
            "description": rng.text(500),
            "schedule": rng.choice(SCHEDULES),
            "start_date": days_ago(rng.randint(-3, 70)),
            "archived": int(rng.random() < 0.25),
            "created_at": rng.stamp(),
        }
        for index, (user_id, name) in enumerate(
            rng.pairs([1, 2, 3, 99], NAMES, 0.5), start=1
        )
    ]
    habit_ids = [habit["habit_id"] for habit in habits] + [3 * len(habits) + 1]
    user_days = rng.pairs(set(USERS), map(days_ago, range(-1, 100)), 0.85)
    blocks = [rng.block(block_id) for block_id in range(1, 301)]
    return {
        "app_users": [{"user_id": user_id} for user_id in range(1, 7)],
        "habits": habits,
        "habit_records": [
            {
                "habit_id": habit_id,
                "log_date": day,
                "completed": int(rng.random() < 0.85),
                "note": rng.text(500),
                "updated_at": rng.stamp(),
            }
            for habit_id, day in rng.pairs(
                habit_ids, map(days_ago, range(-1, 45)), 0.75
            )
        ],
        "time_blocks": blocks,
        "daily_records": [rng.daily_record(user_id, day) for user_id, day in user_days],
        "day_photos": [
            {
                "daily_record_id": record_id,
                "file_path": f"{day}/{name}",
                "caption": rng.text(300),
            }
            for record_id, (_, day) in enumerate([*user_days, user_days[0]], start=1)
            for name in sorted(
                {rng.choice(FILE_NAMES) for _ in range(rng.randint(0, 2))}
            )
        ],
        "daily_imports": [
            row for user_id in range(1, 25) for row in rng.upload(user_id)
        ],
        "model_files": [
            rng.model_file(*pair) for pair in rng.pairs(range(1, 40), MODES, 0.8)
        ],
        "habit_commands": rng.feed(
            [rng.habit_command(habits) for _ in range(num_commands)]
        ),
        "block_commands": rng.feed(
            [rng.block_command(blocks) for _ in range(num_commands)]
        ),
        "day_commands": rng.feed([rng.day_command() for _ in range(num_commands)]),
        "predict_requests": rng.feed([rng.request() for _ in range(400)], "request_id"),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, probability: float, value: Any, default: Any = None) -> Any:
        return value if self.random() < probability else default

    def pairs(
        self, left_values: Any, right_values: Any, fraction: float
    ) -> list[tuple]:
        right_values = list(right_values)
        pairs = [
            (a, b)
            for a in sorted(left_values)
            for b in right_values
            if self.random() < fraction
        ]
        return self.sample(pairs, len(pairs))

    def stamp(self) -> datetime:
        return NOON - timedelta(hours=12 * self.randint(0, 120))

    def padded(self, text: str | None) -> str | None:
        return (
            text if text is None else self.choice(SPACES) + text + self.choice(SPACES)
        )

    def text(self, length_limit: int) -> str | None:
        long_text = "\N{SUNFLOWER}" * (length_limit + self.randint(0, 1))
        return self.padded(
            self.maybe(0.06, long_text, self.choice([None, None, "", "ok", "día\n2"]))
        )

    def typed_date(self, day: date) -> str | None:
        formatted = self.choice([str(day), f"{day.year}-{day.month}-{day.day}"])
        return self.maybe(
            0.12, self.choice([None, None, "", *BAD_DATES]), self.padded(formatted)
        )

    def typed_time(self, minute: int) -> str:
        formatted = self.choice(["{}:{}", "{:02}:{:02}"]).format(*divmod(minute, 60))
        return self.maybe(0.03, self.choice(BAD_TIMES), self.padded(formatted))

    def interval(self) -> tuple[int, int]:
        start = self.choice([self.randrange(0, 1439, 32), self.randrange(0, 1439, 60)])
        return start, min(start + self.choice([1, 32, 60, 64, 120, 200]), 1439)

    def number(self, name: str) -> float:
        low, high = MEASURE_RANGES.get(name, (0, 100))
        if RECORD_MEASURE_TYPES.get(name) == "int":
            return self.randint(low, min(high, 12))
        return round(self.uniform(low, high if high != 24 else 11), 2)

    def typed_number(self, name: str) -> float:
        return self.maybe(
            0.04, self.choice([float("nan"), -1, 2.5, 1e4]), self.number(name)
        )

    def block(self, block_id: int) -> Record:
        start, end = (
            "{:02}:{:02}".format(*divmod(minute, 60)) for minute in self.interval()
        )
        return {
            "block_id": block_id,
            "user_id": self.choice(USERS),
            "log_date": days_ago(self.maybe(0.2, 0, self.randint(-2, 12))),
            "start_time": start,
            "end_time": end,
            "task_name": self.text(120) or "Write",
            "category": self.choice(CATEGORIES),
            "priority": self.randint(1, 3),
            "completed": self.randint(0, 1),
            "created_at": self.stamp(),
        }

    def daily_record(self, user_id: int, day: date) -> Record:
        return {
            "user_id": user_id,
            "log_date": day,
            **{
                name: self.maybe(0.9, self.number(name))
                for name in RECORD_MEASURE_TYPES
            },
            **self.maybe(0.02, {"interruptions": self.choice([501, 12345, 12355])}, {}),
            "journal": self.text(20_000),
            "updated_at": self.stamp(),
        }

    def upload(self, user_id: int) -> list[Record]:
        rows = [
            {
                "user_id": user_id,
                "log_date": self.padded(str(days_ago(age_days))),
                **{
                    name: self.padded(
                        self.maybe(0.2, self.choice(EDGE_CASE_CELLS), str(value))
                    )
                    for name, value in (
                        (name, self.number(name)) for name in MEASURE_RANGES
                    )
                },
            }
            for age_days in self.sample(range(90, 130), self.randint(1, 20))
        ]
        corruptions = [
            {"log_date": self.choice([None, *BAD_DATES])},
            {"log_date": self.choice(rows)["log_date"]},
            {self.choice(list(MEASURE_RANGES)): self.choice(NON_NUMBERS)},
        ]
        for corruption in corruptions:
            self.choice(rows).update(self.maybe(0.25, corruption, {}))
        return rows

    def model_file(self, user_id: int, mode: str) -> Record:
        def maybe_corrupt(value: Any) -> Any:
            return self.maybe(
                0.9, value, self.choice([None, "7", 2.5, -1, float("nan"), [], {}])
            )

        def generate_metrics(*names: str) -> Any:
            return {
                model: maybe_corrupt(
                    {
                        name: maybe_corrupt(round(self.uniform(9, 9.4), 2))
                        for name in names
                    }
                )
                for model in self.sample([*CANDIDATES, "other"], self.randint(0, 4))
            }

        metadata = {
            "mode": maybe_corrupt(self.maybe(0.9, mode, "Planning")),
            "selected_model": maybe_corrupt(self.choice(CANDIDATES)),
            "features": maybe_corrupt(
                get_mode_features(self.maybe(0.8, mode, MODES[0]))
            ),
            "source": maybe_corrupt("logged"),
            "split_date": maybe_corrupt("2026-03-01"),
            "train_period": maybe_corrupt(
                [maybe_corrupt("2026-01-01"), maybe_corrupt("2026-2-28")]
            ),
            "test_period": maybe_corrupt(["2026-03"]),
            "n_train": maybe_corrupt(50),
            "n_test": maybe_corrupt(12),
            "cv": maybe_corrupt(generate_metrics("rmse_mean")),
            "test_metrics": maybe_corrupt(generate_metrics("mae", "rmse", "r2")),
        }
        text = json.dumps(metadata, indent=2)
        malformed = [
            "",
            text[:-1],
            f"{text} x",
            text * 2,
            f"[{text}]",
            "null",
            text.replace('"', "'"),
        ]
        return {
            "user_id": user_id,
            "model_mode": mode,
            "saved_at": self.choice([NOON, self.stamp()]),
            "metadata_json": self.maybe(0.8, text, self.choice(malformed)),
        }

    def habit_command(self, habits: list[Record]) -> Record:
        habit = self.choice(habits)
        verb = self.choices(
            ["add", "edit", "delete", "done", "missed", "undo"], [3, 5, 1, 9, 3, 3]
        )
        return {
            "user_id": self.maybe(0.9, habit["user_id"], self.choice(USERS)),
            "verb": verb[0],
            "habit_id": self.maybe(
                0.5, habit["habit_id"], self.maybe(0.2, self.randint(1, 200))
            ),
            "habit_ref": self.maybe(0.8, self.padded(self.choice(NAMES))),
            "log_date": self.typed_date(days_ago(self.choice([-1, 0, 1, 2, 40]))),
            "note": self.text(500),
            "habit_name": self.maybe(0.7, self.padded(self.choice(NAMES))),
            "description": self.text(500),
            "schedule": self.maybe(
                0.3, self.choice([*SCHEDULES, " WeekDays", "week-ends", ""])
            ),
            "start_date": self.maybe(
                0.4, self.typed_date(days_ago(self.choice([-1, 1, 2, 60])))
            ),
            "archived": self.maybe(0.3, self.randint(0, 1)),
        }

    def block_command(self, blocks: list[Record]) -> Record:
        block, (start, end) = self.choice(blocks[:150]), self.interval()
        [verb] = self.choices(
            ["add", "edit", "delete", "done", "undo"], [5, 9, 1, 2, 2]
        )
        fill_rate = 0.97 if verb == "add" else 0.5
        return {
            "user_id": self.maybe(0.95, block["user_id"], self.choice(USERS)),
            "verb": verb,
            "block_id": self.maybe(
                0.95, block["block_id"], self.choice([None, 301, 302])
            ),
            "log_date": self.maybe(
                fill_rate, self.typed_date(days_ago(self.randint(-3, 12)))
            ),
            "start_time": self.maybe(fill_rate, self.typed_time(start)),
            "end_time": self.maybe(
                fill_rate, self.typed_time(self.maybe(0.97, end, start))
            ),
            "task_name": self.maybe(
                0.1, self.text(120), self.maybe(fill_rate, " Plan ")
            ),
            "category": self.maybe(
                0.3, self.choice([*CATEGORIES, "Deep Work", "deep-work", "x"])
            ),
            "priority": self.maybe(0.3, self.choice([1, 2, 3, 1, 2, 3, 0])),
            "completed": self.maybe(0.5, self.randint(0, 1)),
        }

    def day_command(self) -> Record:
        fields = [*RECORD_MEASURE_TYPES, "journal"]
        photo = {
            "file_name": self.maybe(
                0.9, self.choice(FILE_NAMES), self.choice([".jpg", "a.jpg\n"])
            ),
            "size_bytes": self.maybe(
                0.8, 1, self.choice([None, -1, 0, 26214400, 26214401])
            ),
            "caption": self.text(300),
        }
        return {
            "user_id": self.choice(USERS),
            "verb": self.choices(["record", "delete", "photo_add"], [8, 1, 6])[0],
            "log_date": self.typed_date(days_ago(self.randint(-1, 20))),
            **{
                name: self.maybe(0.15, self.typed_number(name))
                for name in RECORD_MEASURE_TYPES
            },
            "journal": self.maybe(0.5, self.text(20_000)),
            "clear_fields": self.maybe(0.5, self.choices(fields, k=self.randint(0, 2)))
            or self.maybe(0.05, self.choice([[], [None], ["Journal"]])),
            "photo": self.maybe(0.97, photo),
        }

    def request(self) -> Record:
        overrides = {
            name: self.maybe(0.4, self.typed_number(name)) for name in OVERRIDE_FIELDS
        }
        return {
            "user_id": self.choice([*USERS, 5]),
            "log_date": self.typed_date(days_ago(self.randint(-4, 20))),
            "model_mode": self.choice([*MODES, None]),
            "overrides": self.maybe(0.7, overrides),
        }

    def feed(self, rows: list[Record], id_column: str = "command_id") -> list[Record]:
        """Assign IDs and timestamps, simulating ties, out-of-order arrival and duplicate delivery."""
        for row_id, row in enumerate(rows, start=1):
            issued_at = NOON + timedelta(seconds=20 * self.randint(0, len(rows) // 3))
            delay = timedelta(minutes=self.choice([0, 0, 1, 30, 600]))
            row |= {
                id_column: row_id,
                "issued_at": issued_at,
                "received_at": issued_at + delay,
            }
        delivered = rows + self.sample(rows, len(rows) // 10)
        return self.sample(delivered, len(delivered))
