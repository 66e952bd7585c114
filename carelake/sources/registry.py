"""Parser for the tenant registry, a key-value store export that wraps each attribute in a type descriptor.

The descriptors are ``S`` (string), ``N`` (number encoded as a string), ``BOOL``, ``M`` (map) and ``L`` (list). An
attribute with an unexpected descriptor is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.numbers import parse_decimal
from carelake.functions.text import empty_to_null, strip
from carelake.functions.times import parse_iso

DEFAULT_RETENTION_DAYS = 2555


def parse_tenants(registry: DataFrame) -> DataFrame:
    """Parse the registry into one typed row per tenant.

    ``baa`` is the tenant's Business Associate Agreement; ``baa_expiry_text`` is its unparsed expiry date.
    """
    expiry_text = empty_to_null(V.text("doc", "$.baa_details.M.expiry_date.S"))
    has_baa = (F.length(V.text("doc", "$.baa.S")) > 0) | (
        F.size(V.members("doc", "$.baa.M")) > 0
    )
    retention_days = parse_decimal(
        strip(V.text("doc", "$.data_retention_days.N"))
    ).try_cast("int")
    enabled_flags = F.map_filter(
        V.members("doc", "$.feature_flags.M"), lambda _, flag: V.boolean(flag, "$.BOOL")
    )
    channels = V.view(
        "doc", "$.notification_config.M.channels.L", "array<struct<S:string>>"
    )
    return V.with_parsed_document(registry, "item").select(
        "tenant_id",
        F.coalesce(V.text("doc", "$.tenant_name.S"), F.lit("")).alias("tenant_name"),
        F.coalesce(V.text("doc", "$.status.S"), F.lit("")).alias("status"),
        F.coalesce(has_baa, F.lit(False)).alias("has_baa"),
        parse_iso(expiry_text).alias("baa_expiry"),
        F.coalesce(retention_days, F.lit(DEFAULT_RETENTION_DAYS)).alias(
            "retention_days"
        ),
        F.concat_ws(",", F.sort_array(F.map_keys(enabled_flags))).alias(
            "enabled_flags"
        ),
        V.text("doc", "$.notification_config.M.email.S").alias("notify_email"),
        F.concat_ws(",", channels["S"]).alias("notify_channels"),
        expiry_text.alias("baa_expiry_text"),
    )
