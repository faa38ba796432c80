"""Formatting of names, labels and numbers for the Prometheus text exposition format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape sequences, in the order in which they must be applied.
_HELP_ESCAPES = {"\\": "\\\\", "\n": "\\n"}
_LABEL_ESCAPES = {**_HELP_ESCAPES, '"': '\\"'}


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def escape_help(text: Column) -> Column:
    """Escape help text for a ``# HELP`` line."""
    return _escape(text, _HELP_ESCAPES)


def sanitize_name(name: Column) -> Column:
    """Sanitize a user-supplied name, replacing invalid characters with ``_``."""
    return F.regexp_replace(
        F.coalesce(name, F.lit("")), "^(?![a-zA-Z_:])|[^a-zA-Z0-9_:]", "_"
    )


def disambiguate_name(name: Column, hash_key: Column) -> Column:
    """Resolve a name collision by appending a deterministic hash of ``hash_key``."""
    return F.format_string("%s_%08x", name, F.hash(hash_key))


def sanitize_label_names(names: Column, has_buckets: Column) -> Column:
    """Sanitize user-supplied label names, renaming duplicates and reserved names such as ``le``."""
    sanitized = F.transform(
        names, lambda name: F.translate(sanitize_name(name), ":", "_")
    )

    def resolve_collision(name: Column, index: Column) -> Column:
        is_reserved = name.startswith("__") | (has_buckets & (name == "le"))
        has_collision = is_reserved | (F.array_position(sanitized, name) <= index)
        return F.when(
            has_collision, disambiguate_name(F.regexp_replace(name, "^_+", "_"), index)
        ).otherwise(name)

    return F.transform(sanitized, resolve_collision)


def label_pair(name: Column, value: Column) -> Column:
    """Format a label as ``name="value"`` with the value escaped."""
    return F.concat(name, F.lit('="'), _escape(value, _LABEL_ESCAPES), F.lit('"'))


def format_double(value: Column) -> Column:
    """Format a double losslessly; whole numbers of magnitude below 1e15 print as integers."""
    is_integer = (F.abs(value) < 1e15) & (value == F.rint(value))
    return (
        F.when(is_integer, value.cast("long").cast("string"))
        .when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
        .otherwise(value.cast("string"))
    )
