"""Decode the raw rating feed, which carries one JSON object per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrank.functions.numbers import finite_or_null
from itemrank.functions.times import from_epoch_micros
from itemrank.sources import schemas

# Fields are parsed as variants to preserve whether the JSON value was an integer, a decimal or a string.
_PAYLOAD_SCHEMA = "array<struct<event_id:variant, uid:variant, mid:variant, score:variant, timestamp:variant, seal:variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _variant_to_integer(variant: Column, data_type: str) -> Column:
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type))


def _variant_to_double(variant: Column) -> Column:
    return finite_or_null(
        F.when(
            ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN"),
            variant.try_cast("double"),
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event columns decoded from ``payload`` to ``messages``, along with a ``valid`` flag.

    A valid payload is exactly one JSON object with 64-bit integers ``event_id``, ``uid`` and ``mid``, a 32-bit
    integer ``timestamp`` and a finite number ``score``. For duplicate keys, the last value is used.
    """
    # Spark's JSON reader ignores content after the first value. To detect it, wrap the payload in an array and check
    # that the second element is a sentinel. The sentinel is the payload's own digest, so the payload cannot contain it.
    digest = F.md5("payload")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":"'), digest, F.lit('"}]')
    )
    parsed = messages.withColumn(
        "elements", F.from_json(wrapped_payload, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    body = F.get("elements", 0)
    decoded = F.struct(
        _variant_to_integer(body["event_id"], "long").alias("event_id"),
        _variant_to_integer(body["uid"], "long").alias("uid"),
        _variant_to_integer(body["mid"], "long").alias("mid"),
        _variant_to_double(body["score"]).alias("score"),
        from_epoch_micros(
            _variant_to_integer(body["timestamp"], "int").cast("long") * 1_000_000
        ).alias("ts"),
        F.coalesce(
            F.get("elements", 1)["seal"].try_cast("string") == digest, F.lit(False)
        ).alias("whole"),
    )
    is_valid = F.col("whole")
    for name in schemas.EVENT.names:
        is_valid &= F.col(name).isNotNull()
    # The generator blocks predicate pushdown below the decoding step, which would otherwise decode each payload again.
    return (
        parsed.select(*messages.columns, F.inline(F.array(decoded)))
        .withColumn("valid", is_valid)
        .drop("whole")
    )
