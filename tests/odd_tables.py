"""Generate a small dataset dense in edge cases. All data, including the corrupted bodies, is synthetic.

Values are sampled from short lists, so nulls, duplicates, ties and boundary values are frequent. One number produces
about a third of the records, enough to be treated as a hot key, and sends SMS bursts early in every hour.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import naive_utc, write_tables

NAN = float("nan")
INFINITY = float("inf")
MAX_INT = 2**31 - 1

GATEWAY = "+9992000000100"
NUMBERS = [f"+999{network}0000{line}" for network in (21, 34) for line in range(7)]
EDGE_CASE_NUMBERS = [None, "", f"{NUMBERS[0]} ", "111", "+9", "ü", "\U0001f4de", "￮"]
LOOKUP_NUMBERS = [GATEWAY, *NUMBERS, " 111", "", None]
TOWERS = ["T1", "T1", "T2", "T3", "T4", "T5", "t1", "unlisted", "", None]
SITES = [
    "a.example",
    "a.example",
    "b.example",
    "c.example",
    "d.example",
    "A.EXAMPLE",
    'q"\\\n é',
    "{x}",
    "",
    None,
]
PLANS = ["basic", "plus", "", None]
MALFORMED_BODIES = [
    None,
    b"",
    b"LINK CHECK",
    b"\x1f\x8b\xff",
    b'{"towerId":"T1","ev',
    b'[{"towerId":"T1"}]',
    b"7",
    b"null",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    feed = _make_feed_rows(rng)
    return write_tables(
        folder,
        cdr_feed=_add_duplicates(rng, feed),
        cdr_capture=_add_duplicates(rng, _make_capture_rows(rng, feed)),
        cdr_history=_add_duplicates(rng, _make_history_rows(rng)),
        subscriber_changes=_add_duplicates(rng, _make_change_rows(rng)),
        fraud_cases=[
            {
                "caseid": case_id,
                "subscribernumber": _random_phone_number(rng),
                "fraud": rng.choice([True, False, False, False, None]),
            }
            for case_id in range(25)
        ],
        subscribers=_rows(
            rng,
            20,
            subscribernumber=LOOKUP_NUMBERS,
            subscribername=["Ann", "Éa", None],
            dataplan=PLANS,
        ),
        towers=_rows(
            rng,
            14,
            towerid=["T1", "T2", "T3", "T4", "T5", "", None],
            name=["North", "north", "South ", None],
            address=['2 "Bay" St\\\n', None],
            city=["Ōra", "Zed", "ash", None],
            longitude=[-137.76999, -41.0, 0.0005, 179.5, 180.0, 200.0, None],
            latitude=[-45.5, -45.25, 12.0, -137.0, None],
        ),
        websites=_rows(
            rng,
            12,
            uri=SITES,
            sitename=["One", "one", None],
            category=["news", "video", "", None],
        ),
        offers=_rows(
            rng,
            16,
            uri=SITES,
            offer=["Night", "night", "Promo", None],
            costpermb=[0.5, 0.25, 0.1, 0.0, NAN, None],
        ),
    )


def _rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return _add_duplicates(
        rng,
        [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ],
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=1 + len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_phone_number(rng: random.Random) -> str | None:
    rare_numbers = [f"+99958{rng.randrange(60):04d}"]
    return rng.choice(
        rng.choices(
            [[GATEWAY], NUMBERS, EDGE_CASE_NUMBERS, rare_numbers], [35, 45, 14, 6]
        )[0]
    )


def _fields(rng: random.Random) -> dict:
    return {
        "towerId": rng.choice(TOWERS),
        "imei": rng.choice(
            ["351", "351", "351", f"35{rng.randrange(900)}", "000", "", None]
        ),
        "fromNumber": _random_phone_number(rng),
        "toNumber": _random_phone_number(rng),
        "billingType": rng.choice(
            ["call"] * 5 + ["sms", "data"] * 3 + ["Call", "mms", None]
        ),
        "duration": rng.choice(
            [0, 0, 0, 1, 59, 60, 61, 600, 3600, 86_400, 86_401, MAX_INT, -5, None]
        ),
        "bytes": rng.choice([0, -1, 1, 1024, 51_200, 51_200, 102_400, MAX_INT, None]),
        "protocol": rng.choice([6, 17, 1, None]),
        "port": rng.choice([443, 80, 53, 8080, 9090, None]),
        "uri": rng.choice(SITES),
        "cost": rng.choice([0.0, 0.01, 0.5, 25.0, -1.0, None]),
    }


def _make_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for recordid in range(4000):
        row = {name.lower(): value for name, value in _fields(rng).items()}
        cost = rng.choice([row["cost"]] * 8 + [NAN, INFINITY])
        rows.append(
            {
                **row,
                "recordid": recordid,
                "eventdate": _random_past_time(rng),
                "cost": cost,
            }
        )
    return rows


def _random_past_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.05:
        return rng.choice(
            [
                None,
                naive_utc("00:00:00", "2000-01-01"),
                naive_utc("23:59:59.999999", "2020-01-31"),
            ]
        )
    day = rng.choice([0, 0, 0, 6, 7, 20, 21, 27, 28, rng.randrange(28)])
    second = rng.choice([0, 0, 1, 59, 60, 600, 601, 3599])
    offset = timedelta(
        days=day, hours=rng.choice([0, 0, 3, 4, 7, 17, 18, 20, 23]), seconds=second
    )
    return (
        naive_utc("00:00:00", "2018-12-31")
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))
    )


def _make_change_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "changeid": changeid,
            "subscribernumber": _random_phone_number(rng),
            "changedat": _random_past_time(rng) or naive_utc("00:00:00"),
            "changetype": rng.choice(["upsert", "upsert", "delete", "Delete"]),
            "subscribername": rng.choice(["Bo", None]),
            "dataplan": rng.choice(PLANS),
        }
        for changeid in range(90)
    ]


def _make_feed_rows(rng: random.Random) -> list[dict]:
    rows = []
    enqueued_time = naive_utc("23:40:00", "2019-01-31")
    sequence_numbers = {"0": 0, "1": 0, "10": 65_400}
    while enqueued_time < naive_utc("03:30:00"):
        enqueued_time += timedelta(
            seconds=rng.choices([0, 30, 600, 630], [150, 47, 0.5, 0.5])[0]
        )
        partition = rng.choice(list(sequence_numbers))
        sequence_numbers[partition] += rng.choices([1, 2, 40], [30, 1, 1])[0]
        is_resend = rows and rng.random() < 0.1
        rows.append(
            {
                "partitionid": partition,
                "sequencenumber": sequence_numbers[partition],
                "enqueuedtime": enqueued_time,
                "partitionkey": rng.choice(TOWERS),
                "body": (
                    rng.choice(rows[-20:])["body"]
                    if is_resend
                    else _make_message_body(rng, enqueued_time)
                ),
            }
        )
    return rows


def _make_message_body(rng: random.Random, enqueued_time: datetime) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice([*MALFORMED_BODIES, b"{}", b'{"uri":"\xff"}'])
    event_time = enqueued_time - timedelta(
        seconds=rng.choice([0, 0, 0, 1e-6, 30, 300, 599.999999, 600, 4000, -1e-6, -90])
    )
    timestamp_variants = [
        f"{event_time.isoformat()}Z",
        f"{event_time.isoformat(timespec='microseconds')}9Z",
        f"{(event_time + timedelta(hours=13)).isoformat()}+13:00",
        event_time.isoformat(" ", "seconds"),
        int((event_time - datetime(1970, 1, 1)).total_seconds()),
    ]
    fields = {
        **_fields(rng),
        "eventDate": rng.choice(
            timestamp_variants * 5 + [None, "not set", "2019-02-01", "12:00:00"]
        ),
    }
    if enqueued_time.minute < 25 and rng.random() < 0.3:
        fields.update(
            billingType="sms", fromNumber=rng.choice([GATEWAY, GATEWAY, NUMBERS[0]])
        )
    if rng.random() < 0.15:
        key = rng.choice([*fields, "TowerID", "radio", "a/b.c", ""])
        fields[key] = rng.choice(
            [
                "7",
                1.5,
                True,
                "true",
                [1],
                {"bytes": 4},
                7 if key == "eventDate" else 3 * 10**9,
            ]
        )
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()


def _make_capture_rows(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = {}
    for row in rng.choices(feed[: len(feed) * 9 // 10], k=len(feed)):
        time = row["enqueuedtime"] - timedelta(minutes=rng.choice([0, 0, 0, 45]))
        path = f"{time:%Y/%m/%d/%H}/mobile/cdr/{row['partitionid']}/{time.minute // 30 * 30:02d}/00.avro"
        invalid_paths = [
            f"{path}.tmp",
            path.replace("cdr", "cdr-test"),
            f"2019/02/30{path[10:]}",
            f"2019/02/01/24{path[13:]}",
        ]
        key = rng.choice([path] * 80 + invalid_paths), row[
            "sequencenumber"
        ] + rng.choice([0] * 20 + [1])
        formatted_time = f"{time.month}/{time.day}/{time.year} {time.hour % 12 or 12}:{time:%M:%S %p}"
        rows[key] = {
            "filepath": key[0],
            "sequencenumber": key[1],
            "enqueuedtimeutc": rng.choice(
                [formatted_time] * 20 + ["31/1/2019 1:00:00 PM", "soon"]
            ),
            "body": rng.choice([row["body"]] * 20 + [None, b""]),
        }
    return list(rows.values())
