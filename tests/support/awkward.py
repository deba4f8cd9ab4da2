"""Generate a small city dataset covering the edge cases that the table schemas allow.

All data, including the corrupted text, is synthetic. Values are drawn from small pools so that
ties, duplicates and boundary timestamps are common. One hot key holds a third of the readings.
"""

import math
import random
from datetime import datetime, timedelta

# The evening of the day daylight saving time starts in the test session's time zone.
NOW = datetime(2025, 3, 30, 20, 15)

_MICROSECOND = timedelta(microseconds=1)
_MALFORMED_KEYS = ["", "-0", "7-", "7-0\n", "7-0-1", "７-0", "1" * 19 + "-0"]
_MALFORMED_KEYS += ["007-0", "07-1", "7-7", "999-0"]
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_VALUES += [-0.0, 0.0, -0.04, 0.35, -30.0, 60.0, 100.0, 122.25]
_EDGE_CASE_NUMBERS = [
    "",
    "nan",
    "-inf",
    "1e999",
    "19,5",
    "20.5f",
    "0x1p4",
    "+.5",
    "7.",
    "2e1",
    ".",
    "２０",
]
_EDGE_CASE_DATES = ["2025-02-30", "0000-01-01", "2025-3-30", "2024-02-29", "2025-13-01"]
_EDGE_CASE_TIMES = [
    "24:00:00.0",
    "10:00:60.0",
    "10:00:00",
    "10:00:00.1234567",
    "9:00:00.0",
    "00:00:00.",
]
_EDGE_CASE_PRIVACY = ["Public", "privé", "public ", " private", ""]
_EDGE_CASE_PRIVACY += ['a "b" \\ c', "two\nlines", "#", "a\rb"]


def _random_time(rng: random.Random) -> datetime:
    days = rng.choice([0] * 6 + [1] * 4 + [2, 2, 4, 7, 14, 30, 60, 200, 365, 366, 730])
    hours = rng.choice([0, 0, 0, 1, 1, 2, 20, 20.25, rng.randrange(24)])
    seconds = rng.choice(
        [0, 0, 900, 1800, 30 * rng.randrange(120), rng.uniform(0, 3600)]
    )
    jitter = rng.choice([0, 0, 0, 0, 1, -1]) * _MICROSECOND
    return min(NOW, NOW - timedelta(days=days, hours=hours, seconds=seconds) + jitter)


def _random_delay(rng: random.Random) -> timedelta:
    seconds = rng.choice([0, 1, 1, 2, 5, 30, 31, 45, 599, 600, 601, -600, -601, 9000])
    return timedelta(seconds=seconds)


def _random_key(rng: random.Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(_MALFORMED_KEYS)
    sensor_id = rng.choice([7, 7, 7, 1, 2, 3, 8, rng.randint(1, 16)])
    return (
        "7-0"
        if rng.random() < 0.25
        else f"{sensor_id}-{rng.choice([0, 0, 1, 1, 2, 3])}"
    )


def _random_value(rng: random.Random, sensor_type: int) -> float | None:
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_VALUES)
    values_by_type = {
        1: [45.0, 50.5, round(rng.uniform(30, 70), 2)],
        2: [0.0, 299.9, 300.0, 650.0],
        3: [0.0, 0.0, 1.0],
    }
    return rng.choice(
        values_by_type.get(
            sensor_type, [17.95] * 4 + [19.0, 19.5, 20.0, rng.uniform(15, 25)]
        )
    )


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(4000):
        key, ts = _random_key(rng), _random_time(rng)
        sensor_type = int(key[-1]) if key[-1:].isdigit() else 0
        value = _random_value(rng, sensor_type)
        if rng.random() < 0.03:
            sensor_type = rng.choice([-1, 0, 1, 2, 3, 7])
        voltage = rng.choice(
            [2.0 + (NOW - ts).days / 500] * 20 + [None, math.nan, math.inf, -0.1]
        )
        arrived_at = ts.replace(microsecond=0) + _random_delay(rng)
        rows += [(sensor_type, ts, key, value, voltage, arrived_at)] * rng.choice(
            [1] * 30 + [2, 9]
        )
    for count, step in [(10, 70), (10, 60), (9, 600), (11, 60)]:
        start = NOW - timedelta(days=100 + count, hours=step)
        timestamps = [start + timedelta(seconds=step * i) for i in range(count)]
        rows += [(0, ts, "3-0", float(count + step), 2.5, ts) for ts in timestamps]
    future_ts = NOW + timedelta(minutes=20)
    rows += [
        (0, NOW, "999-0", 20.0, 2.5, NOW),
        (7, future_ts, "stray", None, None, future_ts),
    ]
    ids = rng.sample(range(-100, 10 * len(rows)), len(rows))
    return [(reading_id, *row) for reading_id, row in zip(ids, rows)]


def _make_record(rng: random.Random, ts: datetime, key: str) -> str:
    date = f"{ts:%Y-%m-%d}"
    time = f"{ts:%H:%M:%S.%f}".rstrip("0")
    tokens = [date, time, key.strip(), repr(_random_value(rng, 0)), "2.61"]
    if rng.random() < 0.12:
        index = rng.choice([0, 1, 3, 3, 4])
        tokens[index] = rng.choice(
            {0: _EDGE_CASE_DATES, 1: _EDGE_CASE_TIMES}.get(index, _EDGE_CASE_NUMBERS)
        )
    line = " ".join(tokens)
    corrupted_lines = [
        *("", "None", line[:25], line.replace(" ", "\t"), line.replace(" ", "  ", 1)),
        *(f"  {line}\t", f"\v{line}\f", f"{line} ", f"{line}\u00a0", f"{line}\u2028"),
        *(f"{line} 1050 public", f"{line} 1050 public", line + "1" * 3000 + "x"),
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line


def _make_raw_log(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    existing_events = [(ts, key) for _, _, ts, key, *_ in rng.sample(readings, 400)]
    new_events = [(_random_time(rng), _random_key(rng)) for _ in range(500)]
    lines = [
        _make_record(rng, ts, key)
        for ts, key in existing_events + new_events + new_events[:50]
    ]
    lines += lines[:20] * 3
    return list(zip(rng.sample(range(5000), len(lines)), lines))


def _random_feed_time(rng: random.Random) -> datetime:
    slide_index = rng.choice([0, 1, 2, 119, 120, 121, 240, 500, rng.randrange(300)])
    return NOW + timedelta(seconds=30 * slide_index + rng.choice([0, 0, 10, 29.999999]))


def _make_topic_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for offset in rng.sample(range(5000), 1200):
        sent_at = _random_feed_time(rng)
        payload = _make_record(
            rng, sent_at - _random_delay(rng), _random_key(rng)
        ).encode()
        edge_case_payloads = [None, b"", b"\xff" + payload, payload + b" \xc3"]
        edge_case_payloads += [payload + b"\n", payload + b" a\rb"]
        if rng.random() < 0.1:
            payload = rng.choice(edge_case_payloads)
        elif rows and rng.random() < 0.1:
            payload = rng.choice(rows)[3]
        topic = rng.choice(["0"] * 10 + ["1", "2", "3", "4", "00", "probe"])
        rows += [(offset, topic, sent_at, payload)] * rng.choice([1] * 20 + [2])
    return rows


def _make_landed_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        landed_at = _random_feed_time(rng)
        sensor_type = rng.choice(
            ["0"] * 20 + ["1", "2", "+3", "-1", "t0", "", "1234567890"]
        )
        line = f"{sensor_type} {_make_record(rng, landed_at - _random_delay(rng), _random_key(rng))}"
        file_name = rng.choice(["a.tmp", "A.tmp", f"node/{rng.randrange(200)}.tmp"])
        rows += [(file_name, rng.randint(1, 40), landed_at, line)] * rng.choice(
            [1] * 20 + [2, 12]
        )
    return rows


def _sensors(rng: random.Random) -> list[tuple]:
    edge_case_coords = [(None, 1.0), (math.nan, 1.0), (2.0, math.inf), (-0.0, 0.0)]
    nearby_coords = [(0.0, 0.0)] * 4 + [
        (10.0, 0.0),
        (6.0, 8.0),
        (-6.0, -8.0),
        (-10.5, 0.0),
        (20.0, 0.0),
    ]
    rows = [
        (sensor_id, 1, *rng.choice(nearby_coords[:6])) for sensor_id in (1, 2, 3, 7, 8)
    ]
    other_ids = sorted(set(range(1, 60)) - {row[0] for row in rows} - {16})
    rows += [
        (
            sensor_id,
            rng.randint(1, 6),
            *rng.choice(nearby_coords * 2 + edge_case_coords),
        )
        for sensor_id in other_ids
    ]
    return rows + [(100 + step, 1, 0.0, 9.5 * step) for step in range(1, 6)]


def _make_location_lines(rng: random.Random, sensors: list[tuple]) -> list[tuple]:
    edge_case_names = [
        "location_01.txt",
        "Location_2.txt",
        "location_3.txt\n",
        "étage.txt",
        "😀",
        "～",
    ]
    edge_case_lines = [
        "",
        "# sensor x y",
        "s5 1 1",
        "5 1",
        "5  1 1",
        "5\t1\t1",
        "0 1 1",
        "100001 1 1",
    ]
    edge_case_lines += [
        "-4 1 1",
        "+70 1e1 .5",
        " 071 1 1\t",
        "100000 ? nan",
        "1" * 19 + " 1 1",
    ]
    entries = [
        (
            f"location_{rng.choice([space_id] * 4 + [2])}.txt",
            f"{sensor_id} {rng.choice([x] * 4 + [3])} {y}",
        )
        for sensor_id, space_id, x, y in rng.choices(sensors, k=70)
        if space_id != 4
    ]
    entries += [(rng.choice(edge_case_names), line) for line in edge_case_lines * 3]
    entries += [("location_9.txt", "100000 1 1"), ("location_8.txt", "# empty")]
    return [
        (file_name, line_number, line)
        for line_number, (file_name, line) in enumerate(entries, 1)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return rows by table name. The spaces table omits space 6 and has duplicate space IDs."""
    rng = random.Random(seed)
    readings = _make_readings(rng)
    sensors = _sensors(rng)
    spaces = [
        (1, 1000, "private"),
        (1, 1000, "private"),
        (1, 1050, "public"),
        (2, 1000, "public"),
    ]
    spaces += [
        (3, 1000, "private"),
        (4, 1000, "public"),
        (5, 1050, "private"),
        (9, 1210, "public"),
    ]
    spaces += [(rng.randint(2, 5), 1080, privacy) for privacy in _EDGE_CASE_PRIVACY]
    return {
        "readings": readings,
        "raw_log": _make_raw_log(rng, readings),
        "topic_messages": _make_topic_messages(rng),
        "landed_lines": _make_landed_lines(rng),
        "location_lines": _make_location_lines(rng, sensors),
        "sensors": sensors,
        "spaces": spaces,
    }
