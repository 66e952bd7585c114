"""Reader for the text files that tenants upload to the landing path ``<folder>/<tenant>/<batch>/``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.storage.folders import EMPTY_PARTITION, Folder

_PARTITION_PREFIX_PATTERN = (
    rf"\A(?:tenant_id|batch_id|resource_type)=(?:{EMPTY_PARTITION}\z)?"
)


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into ``value``, deriving the batch key and ``file_name`` from the file path.

    ``place`` holds the path components relative to ``path``. Hive-style partition folders such as
    ``tenant_id=<tenant>`` are also supported. A missing folder or file yields no rows.
    """
    folder = Folder(spark, path)
    reader = spark.read.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    text_df = reader.text([path] if folder.exists() else [], lineSep="\n")
    rel_path = F.regexp_extract(
        "_metadata.file_path",
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth()}}}/(.*)",
        1,
    )
    lines = text_df.select(
        "value",
        F.transform(F.split(_percent_decode(rel_path), "/"), _parse_folder_value).alias(
            "place"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    path_error = F.raise_error(
        F.concat(
            F.lit("Not within a tenant's batch folder: "), F.array_join("place", "/")
        )
    )
    return lines.withColumns(
        {
            "tenant_id": F.when(F.size("place") < 3, path_error).otherwise(
                F.get("place", 0)
            ),
            "batch_id": F.get("place", 1),
            "file_name": F.array_join(F.slice("place", 3, F.size("place")), "/"),
        }
    )


def _parse_folder_value(name: Column) -> Column:
    partition_value = _percent_decode(
        F.regexp_replace(name, _PARTITION_PREFIX_PATTERN, "")
    )
    return F.when(
        name.contains("=") & name.rlike(_PARTITION_PREFIX_PATTERN), partition_value
    ).otherwise(name)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Plus signs are preserved, since they only encode spaces in form data."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
