from __future__ import annotations

import calendar
import csv
import io
import re
from functools import cache

from tests.brute_force.values import (
    FIXED_NOW,
    WHITESPACE,
    batch,
    decimal_number,
    group_by,
    to_iso_date,
    text,
)

INVALID_CELL = object()
# Placeholder for a bare carriage return, which Python's CSV reader would otherwise treat as a line break.
BARE_CR_PLACEHOLDER = "\ue000"


class Upload:
    def __init__(self, row, settings):
        self.id = row.file_id
        self.tenant_id = row.tenant_id
        self.batch_id = row.batch_id
        self.mapping = [entry or {} for entry in settings.column_mapping or []]
        self.resource_type = (
            "Patient" if settings.resource_type is None else settings.resource_type
        )
        file_format = (settings.file_format or "").lower()
        content = (row.content or "").removeprefix("\ufeff")
        self.fixed = file_format == "fixed"
        self.header = None
        if self.fixed:
            self.rows = [line for line in re.split("\r?\n", content) if line]
        else:
            delimiter = {"pipe": "|", "tab": "\t", "semicolon": ";"}.get(
                file_format, ","
            )
            reader = csv.reader(
                io.StringIO(
                    re.sub("\r(?!\n)", BARE_CR_PLACEHOLDER, content), newline=""
                ),
                delimiter=delimiter,
            )
            rows = [
                [cell.replace(BARE_CR_PLACEHOLDER, "\r") for cell in row]
                for row in reader
                if row
            ]
            self.header = rows[0] if rows else None
            self.rows = rows[1:]

    def named_cells(self, row):
        return dict(zip(self.header, row + [None] * len(self.header)))

    def cell(self, row, entry):
        if self.fixed:
            start = entry.get("start") or 0
            width = entry.get("width") or 0
            raw_value = (
                row[start - 1 : start - 1 + width] if min(start, width) >= 1 else None
            )
        else:
            raw_value = self.named_cells(row).get(entry.get("csv_column"))
        return (raw_value or "").strip(WHITESPACE) or None

    def missing_columns(self):
        required = {
            entry["csv_column"] for entry in self.mapping if entry.get("required")
        }
        return sorted(required - {None, *self.header}) if self.header else []

    def typed_rows(self):
        for row_no, row in enumerate(self.rows, 1):
            yield row_no, [
                cast_cell(self.cell(row, entry), entry.get("type"))
                for entry in self.mapping
            ]

    def records(self):
        """Yield each valid row's number, its record, and whether a required value is missing."""
        for row_no, values in self.typed_rows():
            if INVALID_CELL not in values:
                pairs = list(zip(self.mapping, values))
                missing = [
                    entry["csv_column"]
                    for entry, value in pairs
                    if entry.get("required") and value is None
                ]
                values_by_path = {
                    entry["fhir_path"]: value
                    for entry, value in pairs
                    if value is not None
                }
                record = {
                    "resourceType": self.resource_type,
                    "tenant_id": self.tenant_id,
                    "_source": "FLAT_FILE",
                    "_extracted_at": FIXED_NOW.isoformat(),
                    "_missing_required": [name for name in missing if name is not None],
                    **unflatten(
                        [
                            (path.split("."), value)
                            for path, value in values_by_path.items()
                            if path is not None
                        ]
                    ),
                }
                yield row_no, record, bool(missing)


def unflatten(assignments):
    if assignments and not assignments[0][0]:
        return assignments[0][1]
    groups = group_by(assignments, lambda assignment: assignment[0][0])
    children = {
        key: unflatten([(path[1:], value) for path, value in group])
        for key, group in groups.items()
    }
    return (
        [children[key] for key in sorted(children, key=int)]
        if "".join(children).isdigit()
        else children
    )


def cast_cell(cell, data_type):
    if cell is None:
        return None
    if data_type == "integer":
        return (
            int(cell)
            if re.fullmatch("[+-]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
            else INVALID_CELL
        )
    if data_type == "float":
        return INVALID_CELL if decimal_number(cell) is None else decimal_number(cell)
    if data_type == "boolean":
        return cell.lower() in ("true", "yes", "1", "y")
    return (data_type == "date" and parse_date(cell)) or cell


def parse_date(cell):
    year = r"(?P<y>\d{4})"
    month = r"(?P<m>\d\d?)"
    day = r"(?P<d>\d\d?)"
    patterns = (
        f"{year}-{month}-{day}",
        f"{month}/{day}/{year}",
        rf"{year}(?P<m>\d\d)(?P<d>\d\d)",
        rf"{day}-(?P<m>\D+)-{year}",
    )
    months = {
        name.lower(): month_no for month_no, name in enumerate(calendar.month_abbr)
    }
    for pattern in patterns:
        if match := re.fullmatch(pattern, cell, re.ASCII):
            return to_iso_date(
                match["y"], months.get(match["m"].lower(), match["m"]), match["d"]
            )
    return None


@cache
def uploads(tables):
    settings = {batch(row): row for row in tables.ingest_batches}
    return [
        Upload(row, settings[batch(row)])
        for row in tables.flat_files
        if batch(row) in settings
    ]


def get_valid_uploads(tables):
    failed_batches = {
        batch(upload) for upload in uploads(tables) if upload.missing_columns()
    }
    return [upload for upload in uploads(tables) if batch(upload) not in failed_batches]


def delimited_read(tables):
    for upload in uploads(tables):
        for row_no, row in enumerate([] if upload.fixed else upload.rows, 1):
            yield from (
                (upload.id, row_no, *cell) for cell in upload.named_cells(row).items()
            )


def fixed_width_read(tables):
    for upload in uploads(tables):
        for row_no, row in enumerate(upload.rows if upload.fixed else [], 1):
            for position, entry in enumerate(upload.mapping, 1):
                yield upload.id, row_no, position, entry.get("csv_column"), upload.cell(
                    row, entry
                )


def flat_file_header_check(tables):
    for upload in uploads(tables):
        if upload.header:
            missing = upload.missing_columns()
            yield upload.id, *batch(upload), len(upload.header), ",".join(
                missing
            ), not missing


def flat_file_typed_values(tables):
    for upload in uploads(tables):
        for row_no, values in upload.typed_rows():
            for position, (entry, value) in enumerate(zip(upload.mapping, values), 1):
                if value is not None and INVALID_CELL not in values:
                    typed_columns = (
                        value if type(value) is data_type else None
                        for data_type in (str, int, float, bool)
                    )
                    yield upload.id, row_no, position, entry[
                        "fhir_path"
                    ], *typed_columns


def flat_file_extract(tables):
    for upload in get_valid_uploads(tables):
        for row_no, record, _ in upload.records():
            missing = ",".join(record["_missing_required"])
            yield upload.id, row_no, *batch(upload), upload.resource_type, text(
                record, "id"
            ), missing, record
