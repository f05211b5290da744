"""Rebase FX responses to USD for consistency with the other feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_concat,
    map_filter,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_divide,
)

from foliomart.domain import QUOTE_CURRENCY
from foliomart.functions.documents import (
    allow_duplicate_json_keys,
    json_number,
    json_object,
)

RATE_TYPE = "DECIMAL(38, 6)"
_JSON_OBJECT_TYPE = "MAP<STRING, VARIANT>"


def rebase_to_usd(responses: DataFrame) -> DataFrame:
    """Rebase the ``raw`` payload of validated responses to USD and add ``original_base``.

    Each numeric rate is divided by the USD rate; non-numeric rates are dropped. JSON fields other
    than ``base`` and ``rates`` keep their values.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    members = col("members")
    raw_rates = members["rates"].try_cast(_JSON_OBJECT_TYPE)

    def to_usd(_: Column, rate: Column) -> Column:
        return try_divide(json_number(rate), "dollar").try_cast(RATE_TYPE)

    rates = map_filter(
        transform_values(raw_rates, to_usd), lambda _, rate: rate.isNotNull()
    )
    rebased_fields = struct(lit(QUOTE_CURRENCY).alias("base"), rates.alias("rates"))
    document = map_concat(
        map_filter(members, lambda name, _: ~name.isin("base", "rates")),
        to_variant_object(rebased_fields).cast(_JSON_OBJECT_TYPE),
    )
    return (
        responses.withColumn("members", expr(json_object("raw", _JSON_OBJECT_TYPE)))
        .withColumn("dollar", json_number(raw_rates[QUOTE_CURRENCY]))
        .withColumns(
            {
                "raw": to_json(document),
                "original_base": members["base"].try_cast("string"),
            }
        )
        .drop("members", "dollar")
    )


def rebased_rates(rebased: DataFrame) -> DataFrame:
    """Explode the payloads produced by :func:`rebase_to_usd` into one row per rate."""
    document = from_json("raw", f"date STRING, rates MAP<STRING, {RATE_TYPE}>")
    return rebased.select("*", inline(array(document))).select(
        "file_name",
        "loaded_at",
        col("date").alias("quote_date"),
        "original_base",
        explode("rates").alias("currency_code", "usd_rate"),
    )
