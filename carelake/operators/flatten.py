"""Flatten records into lake table rows: a few scalar columns per resource type, plus the full record in ``_raw``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.times import timestamp_literal
from carelake.keys import BATCH_KEY

# Scalar columns of each lake table, mapped to their JSON paths. Other resource types have only the common columns.
TYPE_COLUMNS = {
    "patient": {"birthdate": "birthDate", "gender": "gender"},
    "claim": {
        "status": "status",
        "claim_use": "use",
        "patient_ref": "patient.reference",
        "created": "created",
        "total_value": "total.value",
    },
    "encounter": {
        "status": "status",
        "class_code": "class.code",
        "patient_ref": "subject.reference",
        "period_start": "period.start",
        "period_end": "period.end",
    },
    "condition": {
        "code": "code.coding[0].code",
        "status": "clinicalStatus.coding[0].code",
        "patient_ref": "subject.reference",
        "onset_date": "onsetDateTime",
    },
}
SCALAR_COLUMNS = list(
    dict.fromkeys(name for columns in TYPE_COLUMNS.values() for name in columns)
)
COLUMN_TYPES = {
    "line_id": "bigint",
    **dict.fromkeys(
        [
            "table_name",
            *BATCH_KEY,
            "resource_type",
            "resource_id",
            *SCALAR_COLUMNS,
            "_raw",
        ],
        "string",
    ),
    "total_value": "double",
    "loaded_at": "timestamp",
}


def table_columns(table_name: str) -> list[str]:
    """Return the fixed column names of a lake table."""
    return [
        "line_id",
        *BATCH_KEY,
        "resource_type",
        "resource_id",
        *TYPE_COLUMNS.get(table_name, ()),
        "loaded_at",
        "_raw",
    ]


def flatten(normalized: DataFrame, loaded_at: datetime) -> DataFrame:
    """Replace ``doc`` and ``body`` with the lake columns. Columns that do not apply to a record's type are null."""

    def extract_by_type(name: str) -> Column:
        paths = {
            table.capitalize(): columns[name]
            for table, columns in TYPE_COLUMNS.items()
            if name in columns
        }
        resource_type = F.col("resource_type")
        return F.coalesce(
            *(
                F.when(resource_type == type_name, _extract_scalar(path, name))
                for type_name, path in paths.items()
            )
        )

    columns = {
        "table_name": F.lower("resource_type"),
        "loaded_at": timestamp_literal(loaded_at),
        "resource_id": _extract_scalar("id", "resource_id"),
        **{name: extract_by_type(name) for name in SCALAR_COLUMNS},
    }
    return normalized.withColumns(columns).withColumnRenamed("body", "_raw").drop("doc")


def _extract_scalar(path: str, column_name: str) -> Column:
    """Extract a scalar, preserving explicit nulls. Missing or wrongly typed values default to ``""`` or 0."""
    extractor, default = (
        (V.number, 0.0) if COLUMN_TYPES[column_name] == "double" else (V.text, "")
    )
    return F.coalesce(
        extractor("doc", f"$.{path}"),
        F.when(~F.is_variant_null(V.value("doc", f"$.{path}")), default),
    )
