"""Helpers for loading input tables as Python rows, accessing typed JSON values and parsing timestamps."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from fractions import Fraction
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

FIXED_NOW = datetime(2026, 7, 1, tzinfo=UTC)
WHITESPACE = " \t\r\n"
MISSING = object()


class Tables:
    """Lazily load each Parquet table in a folder as a list of rows, with columns exposed as attributes."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def lines(self):
        sorted_lines = sorted(self.resource_lines, key=lambda line: line.line_id)
        return [
            SimpleNamespace(**vars(line), doc=parse_json_object(line.body))
            for line in sorted_lines
        ]

    def records(self, *resource_types):
        return [
            line
            for line in self.lines
            if line.doc is not None
            and (not resource_types or line.resource_type in resource_types)
        ]


def batch(row):
    return row.tenant_id, row.batch_id


def batch_type(row):
    return row.tenant_id, row.batch_id, row.resource_type


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def filter_by_resource_type(lines, name):
    return [
        line for line in lines if line.doc is not None and line.resource_type == name
    ]


def blank(value):
    return not (value or "").strip(WHITESPACE)


def malformed(line):
    return line.doc is None and not blank(line.body)


def parse_json_object(source):
    try:
        parsed = json.loads(source, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def get_nested(node, *path):
    for segment in path:
        if isinstance(segment, int):
            node = (
                node[segment]
                if isinstance(node, list) and segment < len(node)
                else MISSING
            )
        else:
            node = node.get(segment, MISSING) if isinstance(node, dict) else MISSING
    return node


def text(node, *path):
    value = get_nested(node, *path)
    return value if isinstance(value, str) else None


def number(node, *path, default=None):
    value = get_nested(node, *path)
    return value if type(value) in (int, float) else default


def items(node, *path):
    value = get_nested(node, *path)
    return value if isinstance(value, list) else []


def filled(node, *path):
    value = get_nested(node, *path)
    return value is not MISSING and bool(value)


def id_of(line):
    return text(line.doc, "id") or None


def iso_time(source):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        source or "",
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(source)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def to_iso_date(year, month, day):
    try:
        return date(int(year), int(month), int(day)).isoformat()
    except ValueError:
        return None


def decimal_number(source):
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", source, re.ASCII
    ) and math.isfinite(float(source)):
        return float(source)
    return None


def round_half_up(value, places):
    """Round an exact value half away from zero, returning a Fraction to preserve precision."""
    scale = 10**places
    return Fraction(
        math.floor(abs(value) * scale + Fraction(1, 2)) * (-1 if value < 0 else 1),
        scale,
    )
