"""Slow, pure-Python reference implementations for results SQL cannot express, with a JSON parser independent of the library."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import ROUND_DOWN, ROUND_HALF_EVEN, ROUND_UP, Context
from fractions import Fraction
from operator import itemgetter

_TOKEN = re.compile(
    r'[ \t\r\n]*("(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|[][{}:,])"
)
JSON_WHITESPACE = " \t\r\n"
WEEK_STARTS = [datetime(2025, 3, day, tzinfo=timezone.utc) for day in (8, 15, 22)]
VALID_TOPIC = re.compile(r"[A-Za-z0-9._-]{1,249}")


@dataclass
class JsonNode:
    """A parsed JSON value and its source text. ``kind`` is struct, array, string, boolean, bigint, double or null."""

    kind: str
    value: object
    spelling: str

    def get(self, *path: str) -> JsonNode:
        node = self
        for name in path:
            node = node.value.get(name, NULL) if node.kind == "struct" else NULL
        return node

    def of(self, *kinds: str):
        return self.value if self.kind in kinds else None

    def plain(self):
        """Convert the value to native Python types, dropping null fields."""
        if self.kind == "struct":
            return {
                name: node.plain()
                for name, node in self.value.items()
                if node.kind != "null"
            }
        return (
            [node.plain() for node in self.value]
            if self.kind == "array"
            else self.value
        )


NULL = JsonNode("null", None, "null")


def _read_token(text: str, pos: int, allowed: str | None = None) -> tuple[str, int]:
    match = _TOKEN.match(text, pos)
    if not match or (allowed and match[1][0] not in allowed):
        raise ValueError(pos)
    return match[1], match.end()


def parse(text: str, pos: int = 0) -> tuple[JsonNode, int]:
    """Parse one JSON value starting at ``pos`` and return it with its exclusive end position."""
    token, pos = _read_token(text, pos, '[{"-0123456789tfn')
    start = pos - len(token)
    if token not in "[{":
        value = json.loads(token)
        kind = {str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "double"
        )
        if type(value) is int and -(2**63) <= value < 2**63:
            kind = "bigint"
        return JsonNode(kind, float(value) if kind == "double" else value, token), pos
    closing_bracket = {"[": "]", "{": "}"}[token]
    members = {}
    separator, end = _read_token(text, pos)
    while separator != closing_bracket:
        name = len(members)
        if token == "{":
            name, pos = _read_token(text, pos, '"')
            name = json.loads(name)
            pos = _read_token(text, pos, ":")[1]
        members[name], pos = parse(text, pos)
        separator, pos = _read_token(text, pos, "," + closing_bracket)
        end = pos
    kind, value = (
        ("struct", members) if token == "{" else ("array", [*members.values()])
    )
    return JsonNode(kind, value, text[start:end]), end


def shape_and_records(body: str | None) -> tuple[str, list[JsonNode], bool]:
    """Return a body's shape, its valid records, and whether it has trailing text after the first value."""
    if body is None or not body.strip(JSON_WHITESPACE):
        return "failed" if body is None else "blank", [], False
    try:
        node, end = parse(body)
    except ValueError:
        return "corrupt", [], False
    records = node.value if node.kind == "array" else [node]
    if any(record.kind != "struct" for record in records):
        return "corrupt", [], False
    return (
        "array" if node.kind == "array" else "object",
        records,
        bool(body[end:].strip(JSON_WHITESPACE)),
    )


def parse_all_records(body: str | None) -> list[JsonNode]:
    """Return a body's records, or a single ``_corrupt_record`` record if the body is corrupt."""
    shape, records, _ = shape_and_records(body)
    return (
        [JsonNode("struct", {"_corrupt_record": JsonNode("string", body, "")}, "")]
        if shape == "corrupt"
        else records
    )


def parse_message_object(value: bytes | None) -> JsonNode:
    """Parse a message as a single JSON object, returning ``NULL`` if it is anything else."""
    shape, records, has_trailing_text = shape_and_records(
        value and value.decode("utf-8", "replace") or ""
    )
    return records[0] if shape == "object" and not has_trailing_text else NULL


def claim_id(record: JsonNode) -> int | None:
    return record.get("claim_id").of("bigint")


def extract_claim_fields(record: JsonNode) -> tuple:
    amount = record.get("amount").of("bigint", "double")
    return (
        claim_id(record),
        record.get("people_id").of("bigint"),
        record.get("holder").of("string"),
        None if amount is None else float(amount),
        record.get("status").of("string"),
        record.get("policy", "kind").of("string"),
    )


def string_hash(text: str) -> int:
    data, result = text.encode("utf-16-be"), 0
    for i in range(0, len(data), 2):
        result = (31 * result + int.from_bytes(data[i : i + 2], "big")) % 2**32
    return result - 2**32 if result >= 2**31 else result


def get_stored_messages(puts: list[dict]) -> dict[bytes, dict]:
    """Return the latest put to cf:column for each row key, or an empty dict for rows without one."""
    rows = {put["row_key"]: {} for put in puts}
    for put in sorted(puts, key=lambda put: (put["ts"], put["seq"])):
        if (put["col_family"], put["qualifier"]) == (b"cf", b"column"):
            rows[put["row_key"]] = put
    return rows


def _parse_stored_objects(tables) -> list[JsonNode]:
    messages = (
        parse_message_object(put.get("cell_value"))
        for put in get_stored_messages(tables.rows("claim_store")).values()
    )
    return [message for message in messages if message.kind == "struct"]


def _children(node: JsonNode) -> list[tuple[str | None, JsonNode]]:
    if node.kind == "array":
        return [(None, child) for child in node.value or [NULL]]
    return list(node.value.items()) if node.kind == "struct" else []


def infer_merged_types(nodes: list[JsonNode], path: tuple = ()) -> dict[tuple, str]:
    """Infer the merged type of every path nested under ``nodes``, the values at ``path``."""
    by_name, types = defaultdict(list), {}
    for name, child in (pair for node in nodes for pair in _children(node)):
        by_name[name].append(child)
    for name, children in by_name.items():
        kinds = {child.kind for child in children} - {"null"}
        kind = (
            "double"
            if kinds == {"bigint", "double"}
            else kinds.pop() if len(kinds) == 1 else "string"
        )
        types[(*path, name)] = kind
        if kind != "string":
            types |= infer_merged_types(children, (*path, name))
    return types


def _format_jvm_double(number: float) -> str:
    if number == 0 or 0.001 <= abs(number) < 10**7:
        return repr(number)
    # Doubles are more closely spaced below a power of two, so the nearest decimal may not round-trip when the next one does.
    rounding_modes = (ROUND_HALF_EVEN, ROUND_UP, ROUND_DOWN)
    candidates = (
        Context(digits, rounding).create_decimal(number)
        for digits in range(2, 19)
        for rounding in rounding_modes
    )
    mantissa, exponent = (
        f"{next(candidate for candidate in candidates if float(candidate) == number).normalize():e}".split(
            "e"
        )
    )
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def _format_json_string(text: str) -> str:
    escaped = (json.dumps(char, ensure_ascii=False)[1:-1] for char in text)
    return '"' + "".join(part[:2] + part[2:].upper() for part in escaped) + '"'


def serialize_typed_message(
    node: JsonNode, types: dict[tuple, str], path: tuple = ()
) -> str:
    kind = types.get(path, "struct")
    if node.kind == "null":
        return "null"
    if kind == "string":
        return _format_json_string(
            node.value if node.kind == "string" else node.spelling
        )
    if kind == "array":
        return (
            "["
            + ",".join(
                serialize_typed_message(child, types, (*path, None))
                for child in node.value
            )
            + "]"
        )
    if kind == "struct":
        non_null_fields = sorted(
            (name, child) for name, child in node.value.items() if child.kind != "null"
        )
        fields = (
            f"{_format_json_string(name)}:{serialize_typed_message(child, types, (*path, name))}"
            for name, child in non_null_fields
        )
        return "{" + ",".join(fields) + "}"
    return (
        _format_jvm_double(float(node.value))
        if kind == "double"
        else json.dumps(node.value)
    )


def salvage_records(body: str) -> list[JsonNode]:
    nodes = []
    in_array = body.lstrip(JSON_WHITESPACE).startswith("[")
    pos = body.index("[") + 1 if in_array else 0
    try:
        while True:
            node, pos = parse(body, pos)
            nodes.append(node)
            if in_array:
                pos = _read_token(body, pos, ",")[1]
    except ValueError:
        return [node for node in nodes if node.kind == "struct"]


def payload_validation(tables):
    for payload in tables.rows("api_payloads"):
        shape, _, has_trailing_text = shape_and_records(payload["body"])
        yield payload["payload_id"], shape, len(
            parse_all_records(payload["body"])
        ), has_trailing_text


def feed_fetch_health(tables):
    results_by_feed_day = defaultdict(list)
    for payload, result in zip(tables.rows("api_payloads"), payload_validation(tables)):
        results_by_feed_day[payload["feed_id"], payload["fetched_at"].date()].append(
            result
        )
    for key, results in results_by_feed_day.items():
        _, shapes, counts, trailing_flags = zip(*results)
        yield *key, len(shapes), *map(
            shapes.count, ["failed", "blank", "corrupt"]
        ), sum(trailing_flags), sum(counts)


def infer_payload_schema(tables):
    types = infer_merged_types(
        [
            record
            for payload in tables.rows("api_payloads")
            for record in parse_all_records(payload["body"])
        ]
    )
    return [
        ("".join("[]" if name is None else f".{name}" for name in path)[1:], kind)
        for path, kind in types.items()
    ]


def parse_claim_records(tables):
    for payload in tables.rows("api_payloads"):
        shape, records, _ = shape_and_records(payload["body"])
        if shape == "corrupt":
            yield payload["payload_id"], 1, *[None] * 8, payload["body"]
        for record_no, record in enumerate(records, start=1):
            *fields, policy_kind = extract_claim_fields(record)
            tags = record.get("tags")
            has_valid_tags = tags.kind == "array" and all(
                tag.kind in ("string", "null") for tag in tags.value
            )
            filed = record.get("filed").of("string")
            yield payload["payload_id"], record_no, *fields, filed, policy_kind, (
                tags.plain() if has_valid_tags else None
            ), None


def salvage_payload_records(tables):
    for payload in tables.rows("api_payloads"):
        for record_no, record in enumerate(
            salvage_records(payload["body"] or ""), start=1
        ):
            yield payload["payload_id"], record_no, record.spelling, claim_id(record)


def payload_schema_drift(tables):
    json_types = {"struct": "object", "bigint": "number", "double": "number"}
    fetch_times = defaultdict(list)
    for payload in tables.rows("api_payloads"):
        for record in shape_and_records(payload["body"])[1]:
            for name, node in record.value.items():
                fetch_times[
                    payload["feed_id"], name, json_types.get(node.kind, node.kind)
                ].append(payload["fetched_at"])
    return [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in fetch_times.items()
    ]


def publish_inferred_messages(tables):
    for payload in tables.rows("api_payloads"):
        records = parse_all_records(payload["body"])
        types = infer_merged_types(records)
        for record_no, record in enumerate(records, start=1):
            yield payload["payload_id"], record_no, serialize_typed_message(
                record, types
            )


def ingest_rerun_report(tables):
    count = sum(
        len(parse_all_records(payload["body"]))
        for payload in tables.rows("api_payloads")
    )
    return [
        (1, count, 0, count, count, "pass"),
        (2, count, count, 2 * count, 2 * count, "pass"),
    ]


def ingest_count_check(tables):
    topics = {feed["feed_id"]: feed["topic"] for feed in tables.rows("feeds")}
    fetched_counts = defaultdict(int)
    published_counts = Counter(
        record["topic"] for record in tables.rows("topic_records")
    )
    for payload in tables.rows("api_payloads"):
        fetched_counts[topics.get(payload["feed_id"])] += len(
            parse_all_records(payload["body"])
        )
    for topic in {*topics.values(), *fetched_counts, *published_counts}:
        status = "pass" if fetched_counts[topic] == published_counts[topic] else "fail"
        yield topic, fetched_counts[topic], published_counts[topic], (
            status if VALID_TOPIC.fullmatch(topic or "") else "error"
        )


def claim_delivery_trace(tables):
    stages = [
        Counter(
            claim_id(record)
            for payload in tables.rows("api_payloads")
            for record in parse_all_records(payload["body"])
        ),
        Counter(
            claim_id(parse_message_object(record["msg_value"]))
            for record in tables.rows("topic_records")
        ),
        Counter(map(claim_id, _parse_stored_objects(tables))),
    ]
    for claim in set().union(*stages) - {None}:
        counts = [stage[claim] for stage in stages]
        missing_stages = [
            name
            for name, count in zip(
                ["not_fetched", "not_published", "not_stored"], counts
            )
            if count == 0
        ]
        yield claim, *counts, (
            missing_stages[0]
            if missing_stages
            else "exact" if len(set(counts)) == 1 else "uneven"
        )


def claims_without_person(tables):
    source_ids, loaded_ids = (
        {row["people_id"] for row in tables.rows(name)}
        for name in ("people", "people_copy")
    )
    orphaned_claims = defaultdict(list)
    for record in tables.rows("topic_records"):
        claim, people_id, *_ = extract_claim_fields(
            parse_message_object(record["msg_value"])
        )
        if claim is not None and people_id is not None and people_id not in loaded_ids:
            orphaned_claims[people_id].append(claim)
    return [
        (people_id, len(ids), len(set(ids)), people_id in source_ids)
        for people_id, ids in orphaned_claims.items()
    ]


def claims_table_from_store(tables):
    for key, put in get_stored_messages(tables.rows("claim_store")).items():
        record = parse_message_object(put.get("cell_value"))
        if claim_id(record) is not None:
            yield key, put["ts"], *extract_claim_fields(record)


def stored_claim_field_audit(tables):
    objects = _parse_stored_objects(tables)
    expected_types = {
        "claim_id": ["bigint"],
        "people_id": ["bigint"],
        "amount": ["bigint", "double"],
    }
    for name in (
        "claim_id",
        "people_id",
        "amount",
        "holder",
        "status",
        "filed",
        "policy.kind",
    ):
        nodes = [message.get(*name.split(".")) for message in objects]
        missing_count = sum(node.kind == "null" for node in nodes)
        empty_count = sum(node.spelling == '""' for node in nodes)
        valid_count = sum(
            node.kind in expected_types.get(name, ["string"]) and node.spelling != '""'
            for node in nodes
        )
        yield name, len(objects), missing_count, empty_count, len(
            objects
        ) - missing_count - empty_count - valid_count


def stream_claims_upsert(tables):
    latest, counts = {}, Counter()
    sorted_records = sorted(
        tables.rows("topic_records"),
        key=itemgetter("msg_ts", "topic", "partition_id", "msg_offset"),
    )
    for record in sorted_records:
        fields = extract_claim_fields(parse_message_object(record["msg_value"]))
        latest[fields[0]] = (*fields, record["msg_ts"])
        counts[fields[0]] += 1
    return [(*row, counts[claim]) for claim, row in latest.items() if claim is not None]


def stream_delivery_alerts(tables):
    publish_times = defaultdict(list)
    for record in tables.rows("topic_records"):
        publish_times[claim_id(parse_message_object(record["msg_value"]))].append(
            record["msg_ts"]
        )
    for payload in tables.rows("api_payloads"):
        fetched_at = payload["fetched_at"]
        for claim in {
            claim_id(record) for record in parse_all_records(payload["body"])
        } - {None}:
            if not any(
                fetched_at <= msg_ts <= fetched_at + timedelta(minutes=10)
                for msg_ts in publish_times[claim]
            ):
                yield payload["payload_id"], claim, fetched_at


def stream_hourly_topic_health(tables):
    values_by_topic_hour = defaultdict(list)
    for record in tables.rows("topic_records"):
        hour = record["msg_ts"].replace(minute=0, second=0, microsecond=0)
        values_by_topic_hour[record["topic"], hour].append(record["msg_value"] or b"")
    for key, values in values_by_topic_hour.items():
        malformed_count = sum(
            parse_message_object(value).kind != "struct" for value in values if value
        )
        yield *key, len(values), sum(map(len, values)), values.count(
            b""
        ), malformed_count


def to_canonical_json(value) -> str:
    """Serialize a value to JSON with sorted keys for comparison, keeping integers and floats distinct."""
    return json.dumps(value, sort_keys=True)


def routed_messages(tables):
    topics = {
        feed["feed_id"]: feed["topic"]
        for feed in tables.rows("feeds")
        if VALID_TOPIC.fullmatch(feed["topic"])
    }
    for payload in tables.rows("api_payloads"):
        for record_no, record in enumerate(
            parse_all_records(payload["body"]) if payload["feed_id"] in topics else [],
            start=1,
        ):
            yield payload["payload_id"], record_no, topics[
                payload["feed_id"]
            ], to_canonical_json(record.plain()), claim_id(record)


def canonicalize_message(message: str) -> str:
    """Normalize a published message with ``to_canonical_json``, preserving null fields."""

    def to_python(node: JsonNode):
        if node.kind == "struct":
            return {name: to_python(child) for name, child in node.value.items()}
        return (
            [to_python(child) for child in node.value]
            if node.kind == "array"
            else node.value
        )

    node, end = parse(message)
    assert end == len(message)
    return to_canonical_json(to_python(node))


def meaning(node: JsonNode):
    """Return a hashable comparison key that ignores JSON formatting, key order and null fields."""
    if node.kind == "struct":
        return frozenset(
            (name, meaning(child))
            for name, child in node.value.items()
            if child.kind != "null"
        )
    if node.kind == "array":
        return tuple(map(meaning, node.value))
    return (
        Fraction(node.spelling)
        if node.kind in ("bigint", "double")
        else repr(node.value)
    )


def _routed_records(tables):
    topics = {
        feed["feed_id"]: feed["topic"]
        for feed in tables.rows("feeds")
        if VALID_TOPIC.fullmatch(feed["topic"])
    }
    for payload in sorted(
        tables.rows("api_payloads"), key=itemgetter("fetched_at", "payload_id")
    ):
        for record_no, record in enumerate(
            parse_all_records(payload["body"]) if payload["feed_id"] in topics else [],
            start=1,
        ):
            yield payload, record_no, topics[payload["feed_id"]], record


def _get_run_number(payload: dict, cutoffs) -> int:
    return 1 + sum(payload["fetched_at"] >= cutoff for cutoff in cutoffs)


def lost_messages(tables):
    unmatched_counts = Counter(
        (row["topic"], meaning(parse_message_object(row["msg_value"])))
        for row in tables.rows("topic_records")
    )
    for payload, record_no, topic, record in _routed_records(tables):
        unmatched_counts[topic, meaning(record)] -= 1
        if unmatched_counts[topic, meaning(record)] < 0:
            yield payload["payload_id"], record_no, topic, to_canonical_json(
                record.plain()
            ), claim_id(record)


def publish_runs_with_ledger(tables):
    end_offsets = defaultdict(int)
    topic_offsets = Counter()
    for row in tables.rows("topic_records"):
        end_offsets[row["topic"], row["partition_id"]] = max(
            end_offsets[row["topic"], row["partition_id"]], row["msg_offset"] + 1
        )
    for (topic, _), end_offset in end_offsets.items():
        topic_offsets[topic] += end_offset
    fetched_counts = Counter(
        (_get_run_number(payload, WEEK_STARTS), topic)
        for payload, _, topic, _ in _routed_records(tables)
    )
    for (run_no, topic), count in sorted(fetched_counts.items()):
        topic_offsets[topic] += count
        yield run_no, topic, count, topic_offsets[topic] - count, topic_offsets[
            topic
        ], count


def load_evolving_schema(tables, cutoffs=WEEK_STARTS):
    def count_non_null_values(nodes: list[JsonNode], path: tuple) -> int:
        for segment in path:
            nodes = [
                child
                for node in nodes
                for name, child in _children(node)
                if name == segment
            ]
        return sum(node.kind != "null" for node in nodes)

    records, previous_types = [], {}
    for load_no in range(1, len(cutoffs) + 2):
        payloads = (
            payload
            for payload in tables.rows("api_payloads")
            if _get_run_number(payload, cutoffs) == load_no
        )
        records += [
            record
            for payload in payloads
            for record in parse_all_records(payload["body"])
        ]
        types = infer_merged_types(records)
        for path, kind in types.items():
            change = (
                "added"
                if path not in previous_types
                else "kept" if previous_types[path] == kind else "retyped"
            )
            field_path = "".join("[]" if name is None else f".{name}" for name in path)[
                1:
            ]
            yield load_no, field_path, kind, change, count_non_null_values(
                records, path
            )
        previous_types = types


def load_claims_with_person_as_of(tables):
    versions = defaultdict(list)
    sort_columns = ("updated_at", "extract_no", "full_name", "email", "city", "balance")
    for row in tables.rows("people_copy") + tables.rows("people_extracts"):
        if row["people_id"] is not None and row["updated_at"] is not None:
            versions[row["people_id"]].append({"extract_no": 0} | row)
    for record in tables.rows("topic_records"):
        claim, people_id, *_ = extract_claim_fields(
            parse_message_object(record["msg_value"])
        )
        candidates = [
            row for row in versions[people_id] if row["updated_at"] <= record["msg_ts"]
        ]
        as_of_version = max(
            candidates,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in sort_columns
            ],
            default={},
        )
        outcome = (
            "matched"
            if as_of_version
            else "too_early" if versions[people_id] else "unknown"
        )
        if claim is not None:
            position = record["topic"], record["partition_id"], record["msg_offset"]
            yield *position, claim, people_id, *map(
                as_of_version.get, (*sort_columns[2:], "updated_at")
            ), outcome


def propagate_source_deletes(tables):
    copy_counts = Counter(row["people_id"] for row in tables.rows("people_copy"))
    put_counts = Counter()
    row_keys = defaultdict(set)
    wide_row_counts = Counter(row["row_key"] for row in tables.rows("scanned_rows"))
    for put in tables.rows("claim_store"):
        put_counts[put["row_key"]] += 1
        if (put["col_family"], put["qualifier"]) == (b"cf", b"column"):
            row_keys[
                parse_message_object(put["cell_value"]).get("people_id").of("bigint")
            ].add(put["row_key"])
    for people_id in copy_counts.keys() - {
        None,
        *(row["people_id"] for row in tables.rows("people")),
    }:
        yield people_id, copy_counts[people_id], wide_row_counts[
            b"r%d" % people_id
        ], len(row_keys[people_id]), sum(map(put_counts.get, row_keys[people_id]))


def exported_records(tables):
    record_counts, offsets = Counter(), Counter()
    for payload in sorted(tables.rows("api_payloads"), key=itemgetter("payload_id")):
        for record in shape_and_records(payload["body"])[1]:
            feed_id = payload["feed_id"]
            record_counts[feed_id] += 1
            yield feed_id, record_counts[feed_id], offsets[
                feed_id
            ] + 1, record.spelling, claim_id(record)
            offsets[feed_id] += 1 + len(record.spelling.encode())
