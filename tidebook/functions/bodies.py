"""Strict parsing of the JSON bodies in feed responses and raw files.

``from_json`` ignores content after the first complete value and returns partial results for
malformed input. To reject both cases, a body is parsed inside an envelope: an object whose first
member is the body and whose second is an end sentinel. The envelope parses cleanly, with exactly
these two members, only if the body is one complete value of the expected schema. Envelope keys are
random, so a body cannot spoof them.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.values import strip

ANY_OBJECT = "struct<>"
ALL_FIELDS = "map<string,string>"
INTEGER = "bigint"

_BARE, _WRAPPED, _END = (f"frame_{secrets.token_hex(12)}" for _ in range(3))
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def string_struct_type(field_names: Iterable[str]) -> str:
    """Build a DDL struct type that reads the given fields as strings, to be cast later."""
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


def is_object(body: Column) -> Column:
    return body.rlike(r"\A\s*\{")


def wrap_items(body: Column) -> Column:
    """Wrap a non-object body under an ``items`` key. Objects are returned unchanged."""
    return F.when(is_object(body), body).otherwise(
        F.concat(F.lit('{"items":'), body, F.lit("}"))
    )


def parse_items(
    body: Column, element_type: str, allow_wrapper: Column | bool = False
) -> Column:
    """Parse the entire body as a JSON array of ``element_type``, or return null if it is invalid.

    With ``allow_wrapper``, an object that has such an array under ``items`` is accepted too.
    """
    field_types = {
        _BARE: f"array<{element_type}>",
        _WRAPPED: f"struct<items:array<{element_type}>>",
    }

    def extract_items(envelope: Column) -> Column:
        items = F.coalesce(
            _unwrap_envelope(envelope, _BARE),
            _unwrap_envelope(envelope, _WRAPPED)["items"],
        )
        return F.when(F.forall(items, F.isnotnull), items)

    field = F.when(F.lit(allow_wrapper) & is_object(body), _WRAPPED).otherwise(_BARE)
    return _parse_with_envelope(body, field, field_types, extract_items)


def is_json(body: Column) -> Column:
    """Return true if the body is exactly one JSON value, of any type."""
    is_valid = _parse_with_envelope(
        body,
        _BARE,
        {_BARE: "string"},
        lambda envelope: _is_valid_envelope(envelope, _BARE),
    )
    return F.coalesce(is_valid, F.lit(False))


def last_of_each_key(record: Column) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last value as struct parsing does.

    A map with duplicates is sorted by key and position, and the last entry per key is kept.
    """

    def keep_last_per_key(entries: Column) -> Column:
        last_entries = F.filter(
            entries, lambda entry, i: ~entry.key.eqNullSafe(F.get(entries, i + 1).key)
        )
        return F.map_from_entries(
            F.transform(last_entries, lambda entry: F.struct(entry.key, entry.value))
        )

    indexed_entries = F.transform(
        F.map_entries(record),
        lambda entry, i: F.struct(
            entry.key.alias("key"), i, entry.value.alias("value")
        ),
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(record))) < F.size(record)
    return F.when(
        has_duplicates, _bind_once(keep_last_per_key, F.sort_array(indexed_entries))
    ).otherwise(record)


def is_single_line_array(body: Column) -> Column:
    """Return true if Spark's JSON reader can read a valid body's elements directly as rows."""
    return body.rlike(r"\A[ \t]*+\[[^\r\n]*+\s*+\z") & F.is_valid_utf8(body)


def blank_string_values(body: Column) -> Column:
    """Empty the string values of a valid body, so each value's text identifies its JSON type."""
    return F.regexp_replace(
        body, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )


def remove_line_breaks(body: Column) -> Column:
    """Replace line breaks with spaces. In valid JSON they can only be whitespace between tokens."""
    return F.replace(F.replace(body, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def wrap_with_metadata(body: Column, metadata_cols: Iterable[Column | str]) -> Column:
    """Build a JSON object from a valid body's unmodified ``items``, then ``metadata_cols``."""
    wrapped = strip(wrap_items(body))
    metadata_members = F.substr(F.to_json(F.struct(*metadata_cols)), F.lit(2))
    return F.concat(
        F.left(wrapped, F.length(wrapped) - 1), F.lit(","), metadata_members
    )


def _parse_with_envelope(
    body: Column,
    field: Column | str,
    field_types: Mapping[str, str],
    extract: Callable[[Column], Column],
) -> Column:
    """Parse a body as the type of its envelope ``field`` and apply ``extract`` to the envelope."""
    parts = ['{"', field, '":{"body":', body, f',"{_END}":null}}}}']
    fields_ddl = ", ".join(
        f"{name} map<string,{sql_type}>" for name, sql_type in field_types.items()
    )
    parsed = F.from_json(
        F.concat(*map(F.lit, parts)), f"{fields_ddl}, damaged string", _JSON_OPTIONS
    )
    return _bind_once(extract, parsed)


def _bind_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Apply ``function`` with ``value`` bound to a lambda variable, so it is evaluated once."""
    return F.transform(F.array(value), function)[0]


def _is_valid_envelope(envelope: Column, field: str) -> Column:
    return envelope["damaged"].isNull() & (
        F.map_keys(envelope[field]) == F.lit(["body", _END])
    )


def _unwrap_envelope(envelope: Column, field: str) -> Column:
    return F.when(_is_valid_envelope(envelope, field), envelope[field]["body"])
