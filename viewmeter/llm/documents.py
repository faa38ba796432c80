"""Shared helpers for document operators: text expressions and joining results to input rows.

A document table has the columns ``doc_id`` (an integer) and ``text``, and may have others. A
*document* is a distinct pair of the two, nulls included: duplicate rows count as one document and
get the same result. Operators preserve all input rows and columns. A result column overwrites an
input column of the same name; no other column names are reserved.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Return the document join key, a struct that matches even when the id is null."""
    # Match the stored key's exact type so joins add no cast that would hide its partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<id: long, version: long>"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_result: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the struct fields returned by ``build_result``.

    ``results`` has at most one row per ``document``, which is joined on ``key`` (by default
    :func:`document_key`). ``build_result`` receives that row as a struct, or null if unmatched.
    Results grow with the corpus and expand to many times their stored size, so they are never
    broadcast.
    """
    key_col = unique_column_name(docs, "document")
    match_col = unique_column_name(docs, "found")
    result_structs = results.select(F.struct("*").alias(match_col)).hint("merge")
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    joined = keyed.join(
        result_structs, F.col(key_col) == F.col(match_col)["document"], "left"
    )
    return with_struct_fields(joined, build_result(F.col(match_col))).drop(
        key_col, match_col
    )
