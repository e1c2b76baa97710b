"""Reference implementation of the Spark jobs that applies commands sequentially to Python dicts."""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from datetime import date
from itertools import chain, count

from daytally.measures import RECORD_MEASURE_TYPES
from tests.support.rows import Record, run_reference_sql, read_table

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class ReferenceTracker:
    """In-memory state of an export's tables. Habits and blocks are keyed by origin and source ID.

    Each command handler returns the rejection reason, or None if it accepts the command.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.users = [row["user_id"] for row in read_table(folder, "app_users")]
        self.rejections: dict[tuple[str, int], str] = {}
        self.habits = self._keyed("habits", "habit_id")
        self.blocks = self._keyed("time_blocks", "block_id")
        self.ever_on_day = defaultdict(set)
        for key, block in self.blocks.items():
            self.ever_on_day[block["user_id"], block["log_date"]].add(key)
        self.marks = {
            (("stored", row["habit_id"]), row["log_date"]): row
            for row in read_table(folder, "habit_records")
        }
        stored_days = {
            r["daily_record_id"]: r for r in read_table(folder, "daily_records")
        }
        self.days = {(r["user_id"], r["log_date"]): r for r in stored_days.values()}
        for photo in read_table(folder, "day_photos"):
            day = stored_days.get(photo["daily_record_id"], {})
            day.setdefault("paths", []).append(photo["file_path"])

    def commands(
        self, kind: str, *verbs: str, order: str = "issued_at"
    ) -> list[Record]:
        """Return a feed's commands, deduplicated and sorted, with a ``valid`` flag on each."""
        invalid_ids = {
            row["command_id"]
            for row in run_reference_sql(self.folder, f"{kind}_command_violations")
        }
        commands_by_id = {
            row["command_id"]: row
            for row in read_table(self.folder, f"{kind}_commands")
        }
        return [
            row | {"valid": row["command_id"] not in invalid_ids}
            for row in sorted(
                commands_by_id.values(), key=lambda row: (row[order], row["command_id"])
            )
            if not verbs or row["verb"] in verbs
        ]

    def apply(
        self, kind: str, *verbs: str, known_users_only: bool = False
    ) -> ReferenceTracker:
        for command in self.commands(kind, *verbs):
            if not command["valid"]:
                reason = "invalid"
            elif known_users_only and command["user_id"] not in self.users:
                reason = "unknown_user"
            else:
                reason = getattr(self, f"{kind}_command")(command)
            if reason:
                self.rejections[f"{kind}_commands", command["command_id"]] = reason
        return self

    def habit_command(self, command: Record) -> str | None:
        verb = command["verb"]
        user_habits = {
            key: h
            for key, h in self.habits.items()
            if h["user_id"] == command["user_id"]
        }
        key = (
            ("added", command["command_id"])
            if verb == "add"
            else _find_habit(user_habits, command)
        )
        if key is None:
            return "unknown_habit"
        if verb == "delete":
            del self.habits[key]
            self.marks = {
                record_key: record
                for record_key, record in self.marks.items()
                if record_key[0] != key
            }
        elif verb in ("add", "edit"):
            habit = _build_edited_habit(user_habits.get(key), command)
            if habit["habit_name"] in [
                user_habits[other]["habit_name"] for other in set(user_habits) - {key}
            ]:
                return "name_taken"
            self.habits[key] = habit
        elif verb == "undo":
            self.marks.pop((key, target_date(command)), None)
        elif target_date(command) < user_habits[key]["start_date"]:
            return "before_start"
        else:
            record = self.marks.setdefault((key, target_date(command)), {"note": None})
            note = (command["note"] or "").strip() or record["note"]
            record.update(completed=int(verb == "done"), note=note)
        return None

    def block_command(self, command: Record) -> str | None:
        verb = command["verb"]
        key = (
            ("added", command["command_id"])
            if verb == "add"
            else ("stored", command["block_id"])
        )
        block = build_block(command) if verb == "add" else self.blocks.get(key)
        if not block or block["user_id"] != command["user_id"]:
            return "unknown_block"
        if verb == "delete":
            del self.blocks[key]
        elif verb in ("done", "undo"):
            block["completed"] = int(verb == "done")
        else:
            block = block | _parse_block_fields(command)
            if block["end_time"] <= block["start_time"]:
                return "end_not_after_start"
            if self.in_the_way(block) - {key}:
                return "overlaps_block"
            self.blocks[key] = block
            self.ever_on_day[block["user_id"], block["log_date"]].add(key)
        return None

    def in_the_way(self, block: Record) -> set[tuple[str, int]]:
        return {
            key
            for key in self.ever_on_day[block["user_id"], block["log_date"]]
            if (other := self.blocks.get(key))
            and other["log_date"] == block["log_date"]
            and other["start_time"] < block["end_time"]
            and block["start_time"] < other["end_time"]
        }

    def day_command(self, command: Record) -> str | None:
        key = (command["user_id"], target_date(command))
        if command["verb"] == "delete":
            self.days.pop(key, None)
        elif command["verb"] == "record":
            updates = {
                name: command[name]
                for name in RECORD_MEASURE_TYPES
                if command[name] is not None
            }
            updates |= dict.fromkeys(command["clear_fields"] or [])
            if command["journal"] is not None:
                updates["journal"] = command["journal"].strip() or None
            if key in self.days or any(value is not None for value in updates.values()):
                self.days.setdefault(key, {}).update(updates)
        elif key not in self.days:
            return "no_record"
        else:
            paths = self.days[key].setdefault("paths", [])
            stem, extension = f"{key[1]}/{command['photo']['file_name']}".rsplit(".", 1)
            stems = chain([stem], (f"{stem}_{suffix}" for suffix in count(1)))
            paths.append(
                next(p for p in (f"{s}.{extension}" for s in stems) if p not in paths)
            )
        return None

    def row_counts(self) -> list[Record]:
        habit_records = [
            self.habits[key] | r
            for (key, _), r in self.marks.items()
            if key in self.habits
        ]
        user_ids_by_metric = {
            "habit_count": [habit["user_id"] for habit in self.habits.values()],
            "habit_record_count": [record["user_id"] for record in habit_records],
            "completed_record_count": [
                record["user_id"] for record in habit_records if record["completed"]
            ],
            "block_count": [block["user_id"] for block in self.blocks.values()],
            "completed_block_count": [
                b["user_id"] for b in self.blocks.values() if b["completed"]
            ],
            "daily_record_count": [user_id for user_id, _ in self.days],
            "photo_count": [
                key[0] for key, day in self.days.items() for _ in day.get("paths", [])
            ],
        }
        counts = {
            name: Counter(user_ids) for name, user_ids in user_ids_by_metric.items()
        }
        return [
            {"user_id": user_id} | {n: counts[n][user_id] for n in counts}
            for user_id in self.users
        ]

    def _keyed(self, table: str, id_column: str) -> dict[tuple[str, int], Record]:
        return {
            ("stored", row[id_column]): row for row in read_table(self.folder, table)
        }


def to_records(rows: dict[tuple[str, int], Record], columns: list[str]) -> list[Record]:
    """Expand each row's key into ``origin`` and ``source_id``, then select the given columns."""
    full_rows = (
        row | {"origin": key[0], "source_id": key[1]} for key, row in rows.items()
    )
    return [{name: row[name] for name in columns} for row in full_rows]


def target_date(command: Record, column: str = "log_date") -> date:
    raw_date = command[column]
    return (
        date(*map(int, raw_date.strip().split("-")))
        if raw_date
        else command["issued_at"].date()
    )


def build_block(command: Record) -> Record:
    defaults = {
        "category": "other",
        "priority": 2,
        "completed": command["completed"] or 0,
    }
    user_day = {"user_id": command["user_id"], "log_date": target_date(command)}
    return defaults | user_day | _parse_block_fields(command)


def _parse_block_fields(command: Record) -> Record:
    parsers = {
        "log_date": lambda _: target_date(command),
        "start_time": _normalize_time,
        "end_time": _normalize_time,
        "task_name": str.strip,
        "category": _normalize_choice,
        "priority": int,
    }
    return {
        name: parse(command[name]) for name, parse in parsers.items() if command[name]
    }


def _find_habit(
    user_habits: dict[tuple[str, int], Record], command: Record
) -> tuple[str, int] | None:
    if ("stored", command["habit_id"]) in user_habits:
        return ("stored", command["habit_id"])
    if command["habit_ref"] is None:
        return None
    target_name = command["habit_ref"].strip().translate(_ASCII_LOWERCASE_MAP)
    matches = [
        key
        for key, habit in user_habits.items()
        if habit["habit_name"].translate(_ASCII_LOWERCASE_MAP) == target_name
    ]
    return min(
        (key for key in matches if key[0] == "stored"),
        default=matches[0] if matches else None,
    )


def _build_edited_habit(habit: Record | None, command: Record) -> Record:
    parsers = {
        "habit_name": str.strip,
        "description": lambda text: text.strip() or None,
        "schedule": _normalize_choice,
        "start_date": lambda _: target_date(command, "start_date"),
        "archived": int,
    }
    updates = {
        n: parse(command[n]) for n, parse in parsers.items() if command[n] is not None
    }
    if habit:
        return habit | updates
    defaults = {
        "description": None,
        "schedule": "daily",
        "start_date": command["issued_at"].date(),
    }
    return defaults | updates | {"user_id": command["user_id"], "archived": 0}


def _normalize_time(text: str) -> str:
    return ":".join(part.zfill(2) for part in text.strip().split(":"))


def _normalize_choice(text: str) -> str:
    return text.strip().lower().replace("-", "_").replace(" ", "_")
