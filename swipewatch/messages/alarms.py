"""Serialize alarms to and from JSON messages, and flatten their details."""

import json
import operator
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from swipewatch.functions.json_values import with_document
from swipewatch.functions.numbers import finite_or_null
from swipewatch.functions.projection import with_columns_evaluated_once
from swipewatch.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    utc_date,
)
from swipewatch.schemas import ALARM_JSON_SCHEMA, DETAIL_TYPES, POINT_TYPE


def decode_alarms(messages: DataFrame) -> DataFrame:
    """Add ``is_readable`` and the alarm's ``alarm_type``, ``card_id``, ``ts`` and ``details`` to every message.

    Any JSON object counts as readable. Fields that are missing or have the wrong JSON type become null.
    """
    is_readable = F.col("document").isNotNull().alias("is_readable")
    decoded = with_document(messages, ALARM_JSON_SCHEMA).select(
        *messages.columns, is_readable, "document.*"
    )
    return with_columns_evaluated_once(
        decoded, ts=parse_iso_timestamp(F.col("timestamp"))
    ).drop("timestamp")


def filter_readable_alarms(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep only those that parse as an alarm."""
    return decode_alarms(messages).filter("is_readable").drop("is_readable")


def alarm_to_json(alarms: DataFrame) -> Column:
    """Return each alarm's JSON payload: its stored ``document`` if present, otherwise one built from its columns."""
    payload = _build_payload_column(alarms.schema["details"].dataType.json())
    return F.coalesce("document", payload) if "document" in alarms.columns else payload


def encode_alarms(
    alarms: DataFrame, message_id_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each alarm as a message with a null key, taking its id from the column ``message_id_col``."""
    return alarms.select(
        F.col(message_id_col).alias("message_id"),
        F.lit(0).alias("topic_partition"),
        F.lit(None).cast("string").alias("message_key"),
        alarm_to_json(alarms).alias("payload"),
        *keep,
    )


def flat_detail_columns() -> dict[str, Column]:
    """Return the built-in details as flat columns; ``previous_location`` becomes ``previous_lat`` and ``previous_lon``."""
    columns = {}
    for name, data_type in DETAIL_TYPES.items():
        if data_type == POINT_TYPE:
            columns |= {
                name.replace("location", axis): F.col(f"details.{name}.{axis}")
                for axis in ("lat", "lon")
            }
        else:
            columns[name] = F.col(f"details.{name}")
    return columns


def flatten_alarms(alarms: DataFrame) -> DataFrame:
    return alarms.withColumns(flat_detail_columns()).drop("details")


def canonical_details() -> Column:
    """Normalize ``details`` for comparison, so that a null struct equals a struct whose fields are all null."""

    def normalize_field(name: str, data_type: str) -> Column:
        value = F.col(f"details.{name}")
        return (
            F.when(F.coalesce(value["lat"], value["lon"]).isNotNull(), value)
            if data_type == POINT_TYPE
            else value
        )

    return F.struct(
        *(
            normalize_field(name, data_type).alias(name)
            for name, data_type in DETAIL_TYPES.items()
        )
    ).alias("details")


def with_alarm_date(alarms: DataFrame) -> DataFrame:
    return alarms.withColumn("alarm_date", utc_date("ts"))


@lru_cache(maxsize=16)
def _build_payload_column(details_schema_json: str) -> Column:
    """Build the JSON payload expression.

    Cached because building it takes hundreds of JVM calls and streaming jobs need it in every micro-batch.
    """
    envelope = F.struct(
        "alarm_type", "card_id", format_iso_timestamp("ts").alias("timestamp")
    )
    json_prefix = F.regexp_replace(
        F.to_json(envelope, {"ignoreNullFields": "false"}), r"\}\z", ""
    )
    details = F.struct(
        *_sanitize_fields(
            F.col("details"), StructType.fromJson(json.loads(details_schema_json))
        )
    )
    return F.concat(
        json_prefix,
        F.lit(',"details":'),
        F.to_json(details, {"ignoreNullFields": "true"}),
        F.lit("}"),
    )


def _sanitize_fields(struct: Column, schema: StructType) -> list[Column]:
    """Return the struct's fields, nulling out all-null structs and non-finite numbers, which JSON cannot represent."""

    def sanitize(value: Column, data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return finite_or_null(value) if isinstance(data_type, DoubleType) else value
        fields = _sanitize_fields(value, data_type)
        return F.when(
            reduce(operator.or_, (field.isNotNull() for field in fields)),
            F.struct(*fields),
        )

    return [
        sanitize(struct[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
