"""Small input tables covering edge cases: nulls, ties, boundary values, long chains and one skewed host key.

All hosts, files and corrupted values in this module are synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from fleetsift.queries.dataset import TABLE_SCHEMAS
from tests.support import create_arrow_table, make_timestamp, encode

HOSTS = ["ws-1", "WS-1", " ws-1", "007", "7", "", "\ufeffws-2", "\U0001f4bb", "\uff57s"]
TYPES = ["1", "2", "3", "3", "3", "3", "4", "4", "4", "5", "6", "03", "3 ", ""]
NAMES = [
    "bad.exe",
    "bad.exe",
    "bad.exe",
    "BAD.EXE",
    "C:\\Temp\\Bad.exe\n",
    "/tmp/bad.exe",
    "notbad.exe",
    "badXexe",
]
NAMES += ["", "a\nb.exe", "\U0001f4c1.dll", "\uff46.dll", "100%.exe", "\u212a.exe"]
HASHES = ["99999999", "999999990", "\t99999999 ", "", "aa", "AA", "bb", "cc", "\u00c9e"]
REGISTRY_KEYS = [
    "",
    "USER\\Autostart\\a",
    "USER\\autostart\\a",
    "\U0001f511",
    "\uff4b",
    "k" * 64,
]
REGISTRY_DATA = ["", "x", "line\r\nbreak", "\u00e9" * 40, "d" * 8192]
INSTANTS = [
    "2025-03-09T02:30:00Z",
    "2025-03-08T23:59:59Z",
    "2024-02-29T00:00:00Z",
    "1969-12-31T23:59:59Z",
]
INSTANTS += [
    f"2025-03-0{day}T{hour}:00:00Z" for day in range(1, 8) for hour in (10, 15, 20)
]
MALFORMED_INSTANTS = [
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-3-4T05:06:07Z",
    "soon",
]
EDGE_CASE_LINES = [
    "",
    " ",
    ",,,,,",
    "key,a,b,c,d",
    "key",
    "keyboard,a,b,c,d",
    "Key,a,b,c,d",
    "6,a,b,c,",
    "9,a,b,c,,x",
]
EDGE_CASE_LINES += [
    '"q,""r""",a,b,,',
    'q,"open,a,b,c',
    'q,"a"b,c,d,e',
    'q,a"b,c,d,e',
    '"a,b",c,d,e',
    "z, [,],], [, ]",
]


def _random_host(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.4 else rng.choice(HOSTS)


def _time(rng: random.Random) -> datetime:
    if rng.random() < 0.1:
        outliers = [datetime(1969, 12, 31, 23, 59, 59, 999500), datetime(2001, 1, 1)]
        return rng.choice(
            outliers + [datetime(2025, 3, day) for day in (4, 5, 6, 7, 10)]
        )
    # Coarse timestamps produce ties and intervals of exactly one window, gap or quiet period.
    return make_timestamp(
        rng.choice([0, 1, 2, 4, 6, 9, 12, 13]) * 300
        + rng.choice([0, 0, 0, -1e-6, 1e-6, 5, 30, 60])
    )


def _random_event_fields(rng: random.Random) -> list[str]:
    return [
        rng.choice(pool)
        for pool in (TYPES, NAMES, HASHES, REGISTRY_KEYS, REGISTRY_DATA)
    ]


def _randomly_null(rng: random.Random, value):
    return None if rng.random() < 0.05 else value


def _random_message_value(rng: random.Random) -> bytes | None:
    value = encode(*_random_event_fields(rng))
    if rng.random() < 0.85:
        return value
    corrupted = [
        None,
        b"",
        value[: rng.randrange(len(value))],
        value + b"\x01tail",
        b'{"json": 1}',
    ]
    corrupted += [
        b"\x00\xff\xff\xff\xff" + value,
        b"\x00\x00\x00\x00\x01" + value,
        b"\x00" * 5 + value,
    ]
    corrupted += [
        b"\x00\x81",
        b"\x80" * 5,
        b"\xfe\xff\xff\xff\x7f",
        b"\x82\x80\x003" + encode("bad.exe"),
    ]
    corrupted += [encode("3", b"\xed\xa0\x80\xf0\x9f\x93", "99999999", b"\xc0\xaf")]
    return rng.choice(corrupted)


def _generate_message_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for partition, offset in ((0, 0), (1, 2**33), (7, -20)):
        days = [datetime(2025, 3, day) for day in (4, 5, 3, 6, 6)]
        messages = [(day, "ws-1", encode("3", "bad.exe")) for day in days]
        for _ in range(300):
            new_message = (
                _randomly_null(rng, _time(rng)),
                _randomly_null(rng, _random_host(rng)),
                _random_message_value(rng),
            )
            messages.append(rng.choice(messages) if rng.random() < 0.1 else new_message)
        for message in messages:
            offset += rng.choice([1] * 20 + [2, 13, 1000])
            rows.append((partition, offset, *message))
    return rows


def _events(rng: random.Random) -> list[tuple]:
    events = [
        [
            _randomly_null(rng, value)
            for value in (_random_host(rng), *_random_event_fields(rng))
        ]
        for _ in range(400)
    ]
    files = [
        (f"pc-{n}", name, f"{name}-usual")
        for n in range(21)
        for name in ("setup.exe", "\U0001f4c1a.dll")
    ]
    typos = [
        "setup.exe",
        "setupp.exe",
        "etup.exe",
        "setup.ex",
        "s\u0435tup.exe",
        "steup.exe",
        "Setup.exe",
        "a.dll",
    ]
    files += [("pc-0", name, f"typo-{n}") for n, name in enumerate(typos)]
    long_name = "".join(rng.choices("abc", k=700))
    files += [(f"pc-{n}", long_name, "long") for n in range(10)]
    files += [
        (
            "pc-0",
            long_name[:position] + inserted + long_name[position + num_deleted :],
            "long",
        )
        for position in (0, 350, 351, 699)
        for inserted, num_deleted in (("x", 0), ("x", 1), ("", 1), ("xx", 2))
    ]
    files += [("hot", f"chain-{n // 2}", f"link-{(n + 1) // 2}") for n in range(24)]
    files += [
        (f"hop-{(n + 1) // 2}" if n else "ws-1", "tool.exe", f"rare-{n // 2}")
        for n in range(8)
    ]
    events += [[host, "1", name, md5, "", ""] for host, name, md5 in files]
    rows = [
        (event_id, host, _randomly_null(rng, _time(rng)), _time(rng), *fields)
        for event_id, (host, *fields) in enumerate(events)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_line_rows(
    rng: random.Random,
    files: list[str],
    lines_per_file: int,
    value_pools: list[list[str]],
) -> list[tuple]:
    rows = []
    for name in files:
        for line_number in range(1, lines_per_file + 1):
            record = ",".join(
                [_random_host(rng), *map(rng.choice, value_pools)]
            ) + rng.choice(["", "", "", ",,", ",extra"])
            rows.append(
                (
                    name,
                    line_number,
                    rng.choice(EDGE_CASE_LINES) if rng.random() < 0.2 else record,
                )
            )
    return rows


def _generate_main_line_rows(rng: random.Random) -> list[tuple]:
    sizes = ["0", "012", "999999999999", "1234567890123", "-1", "\u0661", " 1"]
    value_pools = [
        INSTANTS + MALFORMED_INSTANTS,
        ["a.exe", "", "\U0001f4c1", "\uff46", '"x,y"'],
        HASHES,
        sizes,
    ]
    rows = _generate_line_rows(rng, ["scan, 1.txt", "scan-2.txt"], 120, value_pools)
    first_file_lines = [text for name, _, text in rows if name == "scan, 1.txt"]
    extra_files = {
        "again.txt": [*reversed(first_file_lines), "short"],
        "one-more.txt": [*first_file_lines, "hot,a,b,c,d"],
        "no-records.txt": ["key,a,b,c,d"],
        "none-either.txt": [""],
        "copies.txt": ["hot,same,same,same,same"] * 130,
        "strays.txt": [
            "\ufeffstray,a,b,c,d",
            "HOT ,a,b,c,d",
            "07,a,b,c,,x",
            "000,a,b,c,d",
            "Ws-1,a,b,c,d",
        ],
    }
    return rows + [
        (name, line_number, text)
        for name, texts in extra_files.items()
        for line_number, text in enumerate(texts, 1)
    ]


def _generate_inventory_rows(
    rng: random.Random, files: list[str], lines_per_file: int, trailing_lines: list[str]
) -> list[tuple]:
    rows = _generate_line_rows(
        rng,
        files,
        lines_per_file,
        [
            ["north", "north", ""],
            ["os 1"],
            ["red", "blue"],
            INSTANTS + MALFORMED_INSTANTS,
        ],
    )
    return rows + [
        (files[n % len(files)], lines_per_file + 1 + n, text)
        for n, text in enumerate(trailing_lines)
    ]


def _generate_rule_rows(rng: random.Random) -> list[tuple]:
    name_patterns = [
        None,
        "",
        "%",
        "_",
        "bad.exe",
        "bad_exe",
        "%bad.exe",
        "C:\\Temp\\%",
        "a_b.exe",
        "_.dll",
        "%\\%",
        "%a%e",
    ]
    hash_patterns = [None, None, "", "99999999", "9999999_", "%9", "a%", "__"]
    bounds = [None, None, make_timestamp(0), make_timestamp(600), make_timestamp(1800)]
    return [
        (
            rule_id,
            rng.choice([None, "3", "4"]),
            name_pattern,
            rng.choice(hash_patterns),
            rng.choice(bounds),
            rng.choice(bounds),
        )
        for rule_id, name_pattern in enumerate(name_patterns * 3)
    ]


def _verdicts(rng: random.Random) -> list[tuple]:
    history = [
        (
            rng.choice(HASHES + ["aa"] * 6),
            rng.choice(["malicious", "clean", "Malicious", None]),
            _time(rng),
        )
        for _ in range(60)
    ]
    history += [
        (md5, "malicious", datetime(2025, 3, 11))
        for md5 in ("aa", "", "rare-1", "unseen")
    ]
    rng.shuffle(history)
    return [(verdict_id, *verdict) for verdict_id, verdict in enumerate(history)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "topic_messages": _generate_message_rows(rng),
        "endpoint_events": _events(rng),
        "main_lines": _generate_main_line_rows(rng),
        "lookup_lines": _generate_inventory_rows(
            rng, ["a", "b"], 50, ["gone,a,b,c,d", "dashes,-,-,-,-", "same,a,b,c,d"]
        ),
        "lookup_patches": _generate_inventory_rows(
            rng,
            ["p1", "p2", "p3"],
            5,
            ["back,-,-,-,-", "gone,-,-,-,-", "back,a,b,c,d", "same,a,b,c,d"],
        ),
        "watch_rules": _generate_rule_rows(rng),
        "file_verdicts": _verdicts(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
