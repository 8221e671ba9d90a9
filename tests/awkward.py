"""Small test tables that cover edge cases. All people, claims and malformed texts are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from loadcheck.plans.loads import SALES_TABLES
from tests.brute_force import string_hash
from tests.support import timestamp_at

TEXTS = [
    None,
    "",
    " ",
    "null",
    "Ana",
    "ana",
    "Ana ",
    "é",
    "e\u0301",
    "🚗" * 21,
    "￮",
    'a"\\\t\n\x1f\x7f/',
    "x" * 20,
]
INVALID_BYTES = [
    b"\xff",
    b"\xfe",
    b"\xef\xbf\xbd",
    b"a\xe2\x82",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf0\x9f\x9a",
]
# The topics of feeds 1 to 6; feed 7 is unknown.
FEED_TOPICS = ["motor", "motor", "a.b", " pet", "x\n", "idle"]

JSON_OBJECTS = [
    "{}",
    '{"claim_id":1,"people_id":7,"holder":"Ana","amount":80.0,"policy":{"kind":"auto","no":null},"tags":["a",null]}',
    '{ "tags" : [ ] , "amount" : 12 , "claim_id" : 2 , "people_id" : 404, "status" : "" , "filed" : "2025-03-01" }',
    '{"claim_id":2,"people_id":15,"amount":"12.5","holder":5,"policy":[{"kind":"auto"}],"tags":["a",1],"status":" "}',
    '{"claim_id":3,"claim_id":4,"holder":"first","holder":null,"policy":{"kind":"a"},"policy":{"kind":1,"kind":"b"}}',
    '{"claim_id":5.0,"people_id":7.00,"amount":1e7,"note":"5.0, \\"a\\":null, \\\\","tags":[null]}',
    '{"claim_id":1e2,"amount":0.0001,"a":null,"b":null,"c":{"d":null,"e":[{"f":null,"g":1,"h":null}]},"z":null}',
    '{"claim_id":"6","Claim_ID":6,"amount":-0.5,"holder":"\\u00e9\\ud83d\\ude97\\u001f\\/\\b","policy":null}',
    '{"claim_id":9223372036854775807,"people_id":9223372036854775808,"amount":123456789012345678901234567890}',
    '{"claim_id":-9223372036854775808,"people_id":-404,"amount":true,"policy":{"kind":""},"tags":"a"}',
    '{"claim_id":0,"people_id":404,"a.b":1,"":{"":[[1],[2.5]]},"🚗":1,"￮":2,"visits":[{"code":"V1"},{"units":2}]}',
    '{"claim_id":null,"policy":{ "kind" : "home" },"visits":[],"filed":20250301,"grid":[[],[[]]]}',
    '{"data":[{"claim_id":8},{"claim_id":9}]}',
]

MALFORMED_BODIES = [
    "",
    " \t\r\n",
    "\x0c",
    "null",
    "5",
    '"text"',
    "<html>Service unavailable</html>",
    '\ufeff{"claim_id":1}',
    "{'claim_id':1}",
    '{"claim_id":NaN}',
    '{"claim_id":01}',
    '{"claim_id":1,}',
    '{"claim_id":1,"note":"a\tb"}',
    '{"claim_id":1,"note":"\\x"}',
    '{"claim_id":1,"amount":5.}',
    '{"claim_id":1',
    '{"claim_id":1} trailing',
    '{"claim_id":1}]',
    '{"claim_id":1},2',
    '{"claim_id":1},"claim_id":2}',
    '{"claim_id":1}\n7 "x" [{"claim_id":3}]{"claim_id":2}\n{"claim_id":',
    "[]",
    " [ ] \n",
    "[] []",
    "[{}]",
    '[{"claim_id":1},null]',
    '[{"claim_id":1},3,[{"claim_id":2}],{"claim_id":4}]',
    '[{"claim_id":1},]',
    '[{"claim_id":1} {"claim_id":2}]',
    '[{"claim_id":1}',
    '[{"claim_id":1},{"claim_id":2,"note":"}]',
    '[{"claim_id":1}] {"claim_id":2}',
    '[,{"claim_id":1}]',
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = random.Random(seed)
    people = _generate_people(rng, 300)
    records = _generate_topic_records(rng)
    return {
        "people": people,
        "people_copy": _generate_faulty_copy(rng, people),
        "people_extracts": _generate_extracts(rng, people),
        "feeds": [
            (feed_id, "https://feeds.example", topic)
            for feed_id, topic in enumerate(FEED_TOPICS, start=1)
        ],
        "api_payloads": _generate_payloads(rng),
        "topic_records": records,
        "claim_store": _generate_claim_store(rng, records),
        "cell_puts": _generate_cell_puts(rng),
        "scanned_rows": _generate_scanned_rows(rng),
        **dict.fromkeys(SALES_TABLES, [(1, "a"), (1, "a"), (None, None)]),
    }


def _generate_person(rng: random.Random, people_id: int | None) -> tuple:
    return (
        people_id,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        rng.choice(TEXTS[:8]),
        rng.choice([None, *map(Decimal, ["0.00", "-0.50", "12.30", "9999999999.99"])]),
        rng.choice([None, date(1969, 12, 31), date(2024, 2, 29), date(2024, 3, 1)]),
        rng.choice(
            [
                None,
                datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
                timestamp_at(microseconds=1999),
                timestamp_at(),
            ]
        ),
    )


def _generate_people(rng: random.Random, count: int) -> list[tuple]:
    ids = [
        *range(-105, 130),
        *range(999_990, 1_000_010),
        -(2**63),
        2**62,
        2**62 + 1,
        None,
        None,
    ]
    people = [
        _generate_person(rng, people_id) for people_id in ids + [7] * (count - len(ids))
    ]
    return people + people[::40] + [(None,) * 7] * 2


def _generate_faulty_copy(rng: random.Random, people: list[tuple]) -> list[tuple]:
    out_of_bounds = (
        131,
        "x" * 99,
        "",
        "Elsewhere",
        Decimal("-9999999999.99"),
        date(1900, 1, 1),
        timestamp_at(days=9),
    )
    copied_rows = [_generate_person(rng, 500_000), out_of_bounds]
    for person in people:
        random_value = rng.random()
        if person[0] is not None and (person[0] > 1_000_005 or 20 <= person[0] < 31):
            continue
        if random_value < 0.1:
            copied_rows.append(_generate_person(rng, person[0]))
        elif random_value < 0.15:
            copied_rows.append((person[0], person[2], person[1], *person[3:]))
        elif random_value > 0.25:
            copied_rows += [person] * (3 if random_value > 0.92 else 1)
    return copied_rows


def _generate_extracts(rng: random.Random, people: list[tuple]) -> list[tuple]:
    rows = [(2, *person) for person in people[:60]] + [
        (4, *_generate_person(rng, None))
    ]
    for extract_no in (3, 10, 11):
        ids = [
            7,
            7,
            25,
            None,
            *(1_000_000 + rng.randrange(8 * extract_no) for _ in range(12)),
        ]
        rows += [(extract_no, *_generate_person(rng, people_id)) for people_id in ids]
    return rows + rows[-20:]


def _generate_payloads(rng: random.Random) -> list[tuple]:
    arrays = [
        "[" + " ,\n".join(rng.sample(JSON_OBJECTS, size)) + "]"
        for size in (2, 2, 3, 3, 5, 8, len(JSON_OBJECTS))
    ]
    bodies = [
        None,
        *JSON_OBJECTS,
        *MALFORMED_BODIES,
        *arrays,
        arrays[0],
        arrays[-1][:-40],
        "\n".join(JSON_OBJECTS),
    ]
    feed_ids = [
        rng.randint(1, 7) if payload_id % 7 else 1 for payload_id in range(len(bodies))
    ]
    return [
        (payload_id, feed_ids[payload_id], timestamp_at(minutes=payload_id), body)
        for payload_id, body in enumerate(bodies)
    ]


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    values = [
        None,
        b"Aa",
        b"BB",
        b"polygenelubricants",
        *INVALID_BYTES,
        b'{"claim_id":1,"holder":"Ren\xe9"}',
    ]
    values += [
        text.encode()
        for text in JSON_OBJECTS * 3 + MALFORMED_BODIES + [f" {JSON_OBJECTS[1]}\n"]
    ]
    rare_timestamps = [
        timestamp_at(days=day, hours=1) for day in range(-9, 9) if day != 2
    ] + [timestamp_at(days=-20_149, microseconds=-1)]
    timestamps = [
        timestamp_at(minutes=minute, microseconds=micros)
        for minute in (0, 10, 20, 50, 80)
        for micros in (0, 1, 999)
    ]
    records = []
    partition_sizes = [
        ("motor", 0, 150),
        ("motor", 1, 40),
        ("Motor", 0, 9),
        ("a.b", 0, 9),
        ("123", 3, 9),
        ("", 0, 1),
    ]
    for topic, partition, size in partition_sizes:
        offset = rng.choice([0, 60, 3_000_000_000])
        for _ in range(size):
            msg_ts = rng.choice(rare_timestamps if rng.random() < 0.3 else timestamps)
            records.append(
                (
                    rng.choice([None, b"key"]),
                    rng.choice(values),
                    topic,
                    partition,
                    offset,
                    msg_ts,
                    0,
                )
            )
            offset += rng.choice([1] * 12 + [2, 64, 70_000])
    hash_collisions = [b"Aa", b"BB", b"Aa", b"\xff", b"\xfe"]
    records += [
        (None, value, "it's", 0, offset, timestamp_at(), 0)
        for offset, value in enumerate(hash_collisions)
    ]
    rng.shuffle(records)
    return records


def _generate_claim_store(rng: random.Random, records: list[tuple]) -> list[tuple]:
    puts = []
    for _, value, _, _, _, msg_ts, _ in records[:170]:
        ts = round((msg_ts + timedelta(seconds=rng.randint(-5, 90))).timestamp() * 1000)
        key = f"{ts}-{string_hash((value or b'').decode('utf-8', 'replace'))}".encode()
        puts.append((key, b"cf", b"column", value, ts, len(puts)))
        if rng.random() < 0.2:
            other_value = rng.choice([None, b"", b'{"claim_id":77}'])
            puts.append(
                (key, b"cf", b"column", other_value, ts - rng.randint(0, 1), len(puts))
            )
    edge_case_keys = [
        b"",
        b"1-0\n",
        b"1--0",
        b"1-02112",
        b"1-2112",
        b"1-+2112",
        b"-1-2112",
        b"\xff",
    ]
    for key in [*edge_case_keys, b"1741305600000", b"1741392000000"]:
        puts += [
            (key, b"cf", b"column", b"Aa", 5, len(puts)),
            (key, b"cf", b"checked", None, 6, len(puts)),
        ]
    puts += [
        (b"174130560000\xff", b"cf", b"checked", b"y", 1, 1),
        (b"2-0", b"CF", b"column", b"{}", 1, 1),
    ]
    return puts + puts[::9]


def _generate_cell_puts(rng: random.Random) -> list[tuple]:
    keys = [b"", b"r1", b"R1", b"r10", b"r2", b"r1\x00", *INVALID_BYTES]
    keys += [b"policy#%d" % i for i in range(120)]
    qualifiers = [
        b"holder",
        b"Holder",
        b"kind",
        b"premium",
        b"status",
        b"",
        b"\xff",
        b"\xfe",
    ]
    values = [None, b"", b" ", b"null", b"\x00", b"\xff", b"text", b"x" * 500]
    cutoff_ms = 1_742_601_600_000
    timestamps = [
        -1,
        cutoff_ms - 86_400_000,
        cutoff_ms - 1,
        cutoff_ms,
        cutoff_ms + 1,
        cutoff_ms + 86_400_000,
    ]
    puts = [
        (
            b"hot" if seq % 3 == 0 else rng.choice(keys[:13] if seq % 3 == 1 else keys),
            rng.choice([b"cf", b"cf", b"cf", b"CF", b"\xff,", b""]),
            rng.choice(qualifiers),
            rng.choice(values),
            rng.choice(timestamps),
            seq,
        )
        for seq in range(1500)
    ]
    return puts + puts[::7] + puts[::21]


def _generate_scanned_rows(rng: random.Random) -> list[tuple]:
    keys = [b"", b"r7 ", b"R7", *INVALID_BYTES, *(b"r%d" % i for i in range(-3, 40))]
    texts = [None, b"", b" ", b"null", b"Ana", b"\xff", b"\xef\xbf\xbd"]
    values_by_column = {
        (b"info", b"name"): texts,
        (b"info", b"Name"): texts,
        (b"info", b"email"): texts,
        (b"info", b"city"): texts,
        (b"\xfe", b"\xff"): texts,
        (b"acct", b"balance"): [
            None,
            *b"-0.50|0012.30|9999999999.99|12345678901.00|1.5|1.50\n|+1.50".split(b"|"),
        ],
        (
            b"acct",
            b"joined",
        ): b"2024-02-29|2023-02-29|1599-12-31|1600-01-01|2024-2-9|2024-02-29 |".split(
            b"|"
        ),
    }
    rows = []
    for _ in range(200):
        columns = rng.choices(list(values_by_column), k=rng.choice([0, 1, 1, 4, 9]))
        cells = [(*column, rng.choice(values_by_column[column])) for column in columns]
        key = b"r7" if rng.random() < 0.3 else rng.choice(keys)
        rows.append((key, cells if cells or rng.random() < 0.5 else None))
    name_cell = (b"info", b"name", b"Ana")
    city_cell = (b"info", b"city", None)
    rows += [
        (b"same", [name_cell, city_cell]),
        (b"same", [city_cell, name_cell, city_cell]),
        (b"near", [city_cell]),
        (b"near", [(*city_cell[:2], b"")]),
    ]
    return [(1000 - i, key, cells) for i, (key, cells) in enumerate(rows)]
