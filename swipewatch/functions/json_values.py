"""Strict JSON parsing of a message's ``payload``.

``from_json`` alone is too lenient for validation: it ignores trailing content, coerces ``12`` to the string ``"12"``,
and reports a type mismatch the same way as malformed JSON. The variant type preserves each value's type but is several
times slower. ``from_json`` is therefore the fast path, with variant parsing as a fallback for ambiguous messages.
"""

import operator
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from swipewatch.functions.numbers import finite_or_null
from swipewatch.functions.projection import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches strings that ``from_json`` may have coerced from another JSON type.
_MAYBE_NON_STRING_PATTERN = (
    r"""\A\s*(["{\[]|([-+.\dEe]++|true|false|-?Infinity)\W*\z)"""
)

# Three-letter prefixes of variant SQL type names: the JSON type of each, and those compatible with each column type.
_JSON_TYPE_NAMES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}
_COMPATIBLE_VARIANT_TYPES = {
    "string": ["STR"],
    "boolean": ["BOO"],
    "long": ["BIG"],
    "double": ["BIG", "DEC", "DOU"],
}


def with_document(messages: DataFrame, schema: str) -> DataFrame:
    """Add ``document``: the payload parsed with ``schema``, or null unless it is exactly one valid JSON object.

    Missing, mistyped and non-finite fields are null. For duplicate keys the last value is used, which requires
    ``session.allow_duplicate_json_keys``.
    """
    document_schema = StructType.fromDDL(schema)
    wrapper_schema = (
        StructType()
        .add("items", ArrayType(StructType(list(document_schema)).add("_seal", "long")))
        .add("error", "string")
    )
    parsed_df = with_columns_evaluated_once(
        messages,
        _quick=F.from_json(
            _wrap_payload_with_hash(), wrapper_schema, _STRICT_JSON_OPTIONS
        ),
    )
    payload_item = F.get("_quick.items", 0)
    hash_item = F.get("_quick.items", 1)
    is_well_formed = F.col("_quick.error").isNull() & (hash_item["_seal"] == _seal())
    needs_reparse = reduce(
        operator.or_,
        _strict_reparse_conditions(payload_item, document_schema),
        F.lit(False),
    ).eqNullSafe(True)
    strict_document = _from_variant(
        lambda document: _cast_variant_strictly(document, document_schema)
    )
    document = F.when(
        is_well_formed & ~needs_reparse, payload_item.dropFields("_seal")
    ).otherwise(strict_document)
    return with_columns_evaluated_once(parsed_df, document=document).drop("_quick")


def with_variant(messages: DataFrame) -> DataFrame:
    """Like ``with_document``, but ``document`` is a variant containing all of the payload's fields."""
    return with_columns_evaluated_once(
        messages, document=_from_variant(lambda document: document)
    )


def has_key(name: str) -> Column:
    """Check whether a valid payload has the top-level key, even if its value is null. Reparses the payload."""
    return F.array_contains(F.json_object_keys("payload"), name)


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_names = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPE_NAMES.items() for text in pair)
    )
    return F.coalesce(
        F.try_element_at(type_names, _variant_type_prefix(value)), F.lit("number")
    )


def _seal() -> Column:
    return F.xxhash64("payload")


def _wrap_payload_with_hash() -> Column:
    """Wrap the payload in an array with its hash, which is the second element only if the payload is one JSON value."""
    return F.concat(
        F.lit('{"items":['),
        "payload",
        F.lit(',{"_seal":'),
        _seal().cast("string"),
        F.lit("}]}"),
    )


def _from_variant(convert: Callable[[Column], Column]) -> Column:
    """Parse the payload as a variant and apply ``convert``; null unless the payload is one valid JSON object."""

    def unwrap_payload(wrapped: Column) -> Column:
        is_well_formed = (
            F.try_variant_get(wrapped, "$.items[1]._seal", "bigint") == _seal()
        )
        is_object = F.col("payload").rlike(r"\A\s*\{")
        return F.when(
            is_well_formed & is_object,
            F.try_variant_get(wrapped, "$.items[0]", "variant"),
        )

    # Transforming a single-element array evaluates each step once, however often the next step references its result.
    documents = F.array_compact(
        F.transform(
            F.array(F.try_parse_json(_wrap_payload_with_hash())), unwrap_payload
        )
    )
    return F.get(F.transform(documents, convert), 0)


def _cast_variant_strictly(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        members = (
            (field, F.try_variant_get(value, f"$.{field.name}", "variant"))
            for field in data_type
        )
        fields = (
            _cast_variant_strictly(member, field.dataType).alias(field.name)
            for field, member in members
        )
        return F.when(_variant_type_prefix(value) == "OBJ", F.struct(*fields))
    typed_value = F.when(
        _variant_type_prefix(value).isin(
            _COMPATIBLE_VARIANT_TYPES[data_type.typeName()]
        ),
        value.try_cast(data_type),
    )
    return (
        finite_or_null(typed_value)
        if isinstance(data_type, DoubleType)
        else typed_value
    )


def _strict_reparse_conditions(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the conditions under which a ``from_json`` value may differ from the strictly parsed one."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _strict_reparse_conditions(value[field.name], field.dataType)
    elif isinstance(data_type, StringType):
        yield value.rlike(_MAYBE_NON_STRING_PATTERN)
    elif isinstance(data_type, DoubleType):
        yield F.abs(value) == float("inf")


def _variant_type_prefix(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)
