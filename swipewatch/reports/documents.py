"""Schema-agnostic flattening of stored alarms' JSON documents, independent of which fields the rules emit."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.json_values import json_kind, with_variant
from swipewatch.functions.numbers import finite_or_null
from swipewatch.functions.projection import with_columns_evaluated_once
from swipewatch.functions.times import format_iso_timestamp
from swipewatch.messages.alarms import alarm_to_json
from swipewatch.reports.listings import format_cell
from swipewatch.sources.folders import checkpoint_dataframe

# Maximum number of fields pivoted into their own columns, most frequent first. The rest go into ``other_fields``.
MAX_FIELD_COLUMNS = 1000

_ENVELOPE_KEYS = ["alarm_type", "card_id", "timestamp"]
# Nearly all documents nest at most this many levels below the top level. Only deeper ones go through extra passes.
_LEVELS_PER_PASS = 3


def explode_document_values(alarms: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per alarm and non-envelope leaf value, along with the alarm's ``keep`` columns.

    ``field`` is the value's dot-separated path and ``json_kind`` its JSON type. ``number_value`` is set for numbers;
    ``text`` holds every value as a string, with arrays serialized as JSON. Nulls and non-finite numbers are dropped.
    """
    return _with_flattened_values(alarms, keep).select(*keep, F.inline("values"))


def pivot_document_fields(alarms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, the envelope columns, and a string column for each field found in any alarm."""
    envelope = {
        "alarm_type": F.col("alarm_type"),
        "card_id": F.col("card_id"),
        "timestamp_text": format_iso_timestamp("ts"),
    }
    flattened_df = _with_flattened_values(
        alarms, [*keep, "alarm_type", "card_id", "ts"]
    )
    field_counts_df = (
        flattened_df.select(F.explode("values.field").alias("field"))
        .groupBy("field")
        .count()
    )
    top_fields = (
        field_counts_df.orderBy(F.desc("count"), "field")
        .limit(MAX_FIELD_COLUMNS + 1)
        .collect()
    )
    fields = sorted(row.field for row in top_fields[:MAX_FIELD_COLUMNS])

    columns = [
        *envelope.items(),
        *((field, F.try_element_at("texts", F.lit(field))) for field in fields),
    ]
    if len(top_fields) > len(fields):
        columns.append(
            (
                "other_fields",
                F.to_json(F.map_filter("texts", lambda field, _: ~field.isin(fields))),
            )
        )
    field_map_df = with_columns_evaluated_once(
        flattened_df, texts=F.map_from_arrays("values.field", "values.text")
    )
    pivoted_df = field_map_df.select(
        *keep, *(format_cell(value) for _, value in columns)
    )
    return pivoted_df.toDF(
        *_disambiguate_names([*keep, *(name for name, _ in columns)])
    )


def _with_flattened_values(alarms: DataFrame, keep: Sequence[str]) -> DataFrame:
    parsed_df = with_variant(
        alarms.select(*keep, alarm_to_json(alarms).alias("payload"))
    )
    top_level_nodes = F.filter(
        _object_members(F.lit(""), F.col("document")),
        lambda node: ~node["field"].isin(_ENVELOPE_KEYS),
    )
    pending_df = parsed_df.select(
        *keep, F.coalesce(top_level_nodes, F.array()).alias("nodes")
    )
    flattened_dfs = []
    has_nested_objects = F.array_contains("nodes.json_kind", "object")
    while not flattened_dfs or not pending_df.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            expanded_df = with_columns_evaluated_once(
                pending_df, opened=F.flatten(F.transform("nodes", _expand_node))
            )
            pending_df = expanded_df.select(*keep, F.col("opened").alias("nodes"))
        flattened_dfs.append(pending_df.filter(~has_nested_objects))
        pending_df = checkpoint_dataframe(pending_df.filter(has_nested_objects))

    values = F.filter(
        F.transform("nodes", _value), lambda value: value["text"].isNotNull()
    )
    values_df = with_columns_evaluated_once(
        reduce(DataFrame.unionByName, flattened_dfs), values=values
    )
    # Keys that contain dots can produce duplicate field paths, so keep only the first value for each path.
    deduplicated = F.filter(
        "values",
        lambda value, index: F.array_position("values.field", value["field"])
        == index + 1,
    )
    return values_df.select(*keep, deduplicated.alias("values"))


def _object_members(prefix: Column, value: Column) -> Column:
    def build_node(entry: Column) -> Column:
        field = F.concat(prefix, entry["key"])
        member = entry["value"]
        return F.struct(
            field.alias("field"),
            json_kind(member).alias("json_kind"),
            member.alias("value"),
        )

    return F.transform(F.map_entries(value.cast("map<string,variant>")), build_node)


def _expand_node(node: Column) -> Column:
    members = _object_members(F.concat(node["field"], F.lit(".")), node["value"])
    return F.when(node["json_kind"] == "object", members).otherwise(F.array(node))


def _value(node: Column) -> Column:
    json_type = node["json_kind"]
    number = F.when(
        json_type == "number", finite_or_null(node["value"].try_cast("double"))
    )
    text = F.when(
        number.isNotNull() | ~json_type.isin("number", "null"),
        node["value"].cast("string"),
    )
    struct_fields = {
        "field": node["field"],
        "json_kind": json_type,
        "number_value": number,
        "text": text,
    }
    return F.struct(*(column.alias(name) for name, column in struct_fields.items()))


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append apostrophes to empty or duplicate names, ignoring case because Spark column names are case-insensitive."""
    seen = {}
    for name in names:
        while not name or name.lower() in seen:
            name += "'"
        seen[name.lower()] = name
    return list(seen.values())
