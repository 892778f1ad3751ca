"""A small edge-case dataset with many nulls, duplicates, ties and boundary values.

All data here is synthetic, including the malformed payloads and lines.
"""

import json
import random

from editpulse.functions.times import DAY, HOUR, LATEST_EVENT_SECOND
from tests.support import (
    BASE_TIMESTAMP,
    at,
    make_edit,
    make_epoch_row,
    feed_line,
    history_row,
    stream_record,
)

# The last two sort differently by code point than by UTF-16 code unit.
WIKIS = ["en", "en", "en", "de", "EN", "en ", "", None, "ｗ", "\U0001f310"]
RARE_WIKIS = [f"w{number}" for number in range(20)]
TITLES = [
    "A",
    "A",
    "A",
    "B",
    "a",
    " A",
    "x}{y",
    '{"title":',
    "back\\slash",
    "Ω_😀",
    "",
    None,
]
USERS = ["Ada", "Ada", "Bo", "Bo", "ada", "192.0.2.7", "Çelik", "", None]
TYPES = ["edit", "edit", "edit", "edit", "new", "log", "categorize", "Edit", "", None]
SERVERS = [
    "en.lore.example",
    " DE.Lore.example ",
    "É.facts.example",
    "a..b",
    "a.b",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    0,
    -1,
    LATEST_EVENT_SECOND + 1,
    BASE_TIMESTAMP * 1000,
    2**63 - 1,
    -(2**63),
]
GAP_SECONDS = [0, 0, 1, 1, 7, 20, 29, 30, 59, 60, 61, 299, 300, 301]
DELAYS = [0, 0, 0.25, 0.999999, 2, -3, 30, 60, 60.5, 200, 330, 700, 4000]

MISTYPED_FIELDS = [
    {"bot": "true"},
    {"bot": 1},
    {"namespace": "4"},
    {"namespace": 2**31},
    {"namespace": 1.5},
    {"timestamp": str(BASE_TIMESTAMP)},
    {"timestamp": BASE_TIMESTAMP + 0.5},
    {"timestamp": 2**63},
    {"timestamp": [BASE_TIMESTAMP]},
    {"wiki": 7},
    {"user": True},
    {"type": ["edit"]},
]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    '[{"wiki": "en"}]',
    '{"title": "cut',
    '{"title": "A", "wiki": "en"',
    '{"title": "A", "wiki": "en"} and more',
    '{"wiki": "en"}{"wiki": "de"}',
    '{"wiki": "en"},{"wiki": "de"}',
    "{'wiki': 'en'}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _make_stream_records(rng)
    return {
        "edits": _make_edits(rng),
        "stream_records": records,
        "raw_files": _make_raw_files(rng, records),
        "feed_lines": _make_feed_lines(rng),
        "speed_epochs": _make_speed_epochs(rng),
    }


def make_skewed_edits() -> list[dict]:
    """Return the edge-case edits, skewed by duplicates of one row and an event resent with new ids."""
    resent = [history_row(7, arrived=i % 5, title="A", user="Bo") for i in range(400)]
    return (
        make_edge_case_tables()["edits"]
        + [history_row(-40, title="B")] * 600
        + resent * 2
    )


def _make_timestamps(rng: random.Random, end: int, count: int) -> list[int]:
    """Return sorted timestamps ending at `end`, with gaps at and around the jobs' thresholds."""
    seconds = [end]
    while len(seconds) < count:
        gaps = [1799, 1800, 1801] if rng.random() < 0.01 else GAP_SECONDS
        seconds.append(
            seconds[-1] - rng.choice(gaps if rng.random() < 0.5 else [0, 1, 2])
        )
    return seconds[::-1]


def _make_fields(rng: random.Random) -> dict:
    fields = {
        "title": rng.choice(TITLES),
        "wiki": rng.choice(RARE_WIKIS if rng.random() < 0.15 else WIKIS),
        "user": rng.choice(USERS),
        "bot": rng.choice([False, False, False, False, True, None]),
        "type": rng.choice(TYPES),
        "namespace": rng.choice([0, 0, 0, 1, -1, -2, None]),
        "server_name": rng.choice(SERVERS),
    }
    if rng.random() < 0.3:
        fields |= {
            "wiki": "en",
            "title": "A",
            "user": rng.choice(["Ada", "Bo"]),
            "bot": False,
        }
    if rng.random() < 0.06:
        fields["timestamp"] = rng.choice(INVALID_TIMESTAMPS)
    return fields


def _make_json_text(rng: random.Random, second: int, **extra_fields) -> str:
    if rng.random() < 0.08:
        return rng.choice([*NON_OBJECT_PAYLOADS, "{}"])
    record = make_edit(second, **_make_fields(rng)) | extra_fields
    if rng.random() < 0.12:
        record |= rng.choice(MISTYPED_FIELDS)
    if rng.random() < 0.12:
        del record[rng.choice(list(record))]
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _make_edits(rng: random.Random) -> list[dict]:
    rows = []
    for days_ago in (10, 9, 8, 7, 5, 2, 1, 0):
        for second in _make_timestamps(rng, 2 * HOUR - days_ago * DAY, 220):
            delay = DAY if days_ago and rng.random() < 0.02 else rng.choice(DELAYS)
            arrival_time = min(second + delay, 2 * HOUR + 10)
            rows.append(history_row(second, arrival_time, **_make_fields(rng)))
    rows += [history_row(timestamp=second) for second in (1, 299, LATEST_EVENT_SECOND)]
    rows += [history_row(**dict.fromkeys(make_edit())) for _ in range(3)]
    rows += [row | {"record_id": -row["record_id"]} for row in rng.sample(rows, 40)]
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _make_stream_records(rng: random.Random) -> list[dict]:
    payloads = [
        (_make_json_text(rng, second).encode(), second)
        for second in _make_timestamps(rng, 2 * HOUR, 700)
    ]
    malformed = [
        b'{"title": "\xff"}',
        b"\xc3",
        b'{"title": "A",\n"wiki": "en"}',
        b'{"wiki": 1}\r',
    ]
    payloads += [(payload, 0) for payload in malformed] + rng.sample(payloads, 25)
    return [
        stream_record(
            payload,
            min(second + rng.choice(DELAYS), 2 * HOUR + 10),
            rng.choice(["en", "en", "en", "de ", "unknown", ""]),
        )
        for payload, second in payloads
    ]


def _make_raw_files(rng: random.Random, records: list[dict]) -> list[dict]:
    texts = [record["data"].decode(errors="replace") for record in records]
    texts = [text for text in texts for _ in range(rng.choice([0, 2] + [1] * 20))]
    bodies = ["", " \r\n\n", "junk\n"]
    while texts:
        separator = rng.choice(["", "", "\n", "\r\n", "\n\n", " "])
        size = rng.randint(1, 20)
        bodies.append(separator.join(texts[:size]) + rng.choice(["", separator]))
        texts = texts[size:]
    bodies += rng.sample(bodies, 8) + [""]
    partition_dirs = [
        f"year=2026/month=10/day={day}" for day in (11, 18, 19, 24, 25, 25)
    ]
    partition_dirs += [
        "year=2026/month=02/day=30",
        "year=2026/month=13/day=01",
        "undated",
    ]
    return [
        {
            "file_path": f"history/{rng.choice(partition_dirs)}/delivery-{i}",
            "delivered_at": at(rng.randrange(5)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _make_feed_lines(rng: random.Random) -> list[dict]:
    lines, payloads = [], []
    for i, second in enumerate(_make_timestamps(rng, 2 * HOUR, 500)):
        meta = rng.choice(
            [{"id": f"id-{i}"}] * 12 + [{"id": ""}, {"id": None}, {}, [], 5]
        )
        extra_fields = {
            "meta": meta,
            "length": {"title": "inner"},
            "score": rng.choice([1, 0.5, None]),
        }
        if rng.random() < 0.4:
            log_params = rng.choice(
                [{"target": title} for title in TITLES] + [[], {"target": 3}]
            )
            extra_fields |= {
                "log_type": rng.choice(["move", "move", "block"]),
                "log_params": log_params,
            }
        is_replay = payloads and rng.random() < 0.1
        payloads.append(
            rng.choice(payloads)
            if is_replay
            else _make_json_text(rng, second, **extra_fields)
        )
        prefix = rng.choice(
            ["data: "] * 10 + ["data:", "data:\t ", "Data: ", " data: "]
        )
        for text in (
            prefix + payloads[-1],
            rng.choice(["", "event: message", ": ok", "data"]),
        ):
            lines.append(feed_line(text, second, connection=i // 90 + i % 2))
    return lines + _make_messages_with_ids(random.Random(len(lines)))


def _make_messages_with_ids(rng: random.Random) -> list[dict]:
    """Generate messages with `id:` lines and events that include old and new lengths."""
    lines = []
    sizes = [0, 5, 90, 2**31 - 1] * 3 + [None, -1, 2**31, 1.5, "7"]
    for second in range(150):
        length = {
            key: rng.choice(sizes) for key in ("old", "new") if rng.random() < 0.9
        }
        event = _make_json_text(
            rng, second, meta={"id": f"change-{second // 2}"}, length=length
        )
        id_line = rng.choice(
            [f"id: {second // 3} "] * 6 + ["id:", "ID: 1", f"id:\t{second}"]
        )
        for text in (id_line, f"data: {event}", ""):
            if rng.random() < 0.85:
                lines.append(feed_line(text, second, connection=50 + second % 2))
    return lines


def _make_speed_epochs(rng: random.Random) -> list[dict]:
    # Epoch ids reset after 712, and epoch 71 is written three times.
    epoch_dirs = [
        f"epoch-{epoch_id}" for epoch_id in (0, 1, 7, 9, 10, 71, 71, 100, 712, 0, 1, 71)
    ]
    rows = []
    for minute, epoch_dir in enumerate([*epoch_dirs, "unnumbered"]):
        path = f"live/{epoch_dir}/part-{minute}.parquet"
        write_time = 60 * (minute - minute % 3)
        for window_start in range(write_time - 360, write_time + 1, 60):
            for wiki in rng.sample([*dict.fromkeys(WIKIS), *RARE_WIKIS], 20):
                rows.append(
                    make_epoch_row(
                        path,
                        write_time,
                        window_start,
                        wiki,
                        rng.choice([1, 1, 2, 1500]),
                    )
                )
    return rows
