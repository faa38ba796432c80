"""Remove boilerplate lines that appear in many documents. DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import (
    WHITESPACE,
    ascii_lower,
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from viewmeter.llm.work import stored
from viewmeter.operators.skew import lookup_join
from viewmeter.sources.scratch import release_materialized


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return ``document``, ``position`` and a 128-bit ``hash`` per line with a long enough key."""
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_key_length)
        .select(
            "document",
            "position",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("hash"),
        )
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept_positions, lambda pos: lines[pos]), "\n").alias(
            "kept_text"
        ),
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_key_length: int = 1
) -> DataFrame:
    """Add ``kept_text`` (the text with common lines removed), ``n_lines`` and ``n_dropped``.

    A line's key is the line trimmed of whitespace and ASCII-lowercased. If a key has at least
    ``min_key_length`` characters and occurs in at least ``min_documents`` documents, every line
    with that key is removed. The remaining lines keep their content and order.

    A null or empty text is treated as one empty line. A line counts once per document, even if the
    line or the document's row is duplicated. Texts are never truncated, a null ``doc_id`` is
    treated like any other id, and empty input produces empty output.
    Other columns pass through unless overwritten by a result column of the same name.

    Only hashes and positions are aggregated and joined, with hot hashes salted. Texts are shuffled
    at most once, to join them with the positions to drop.
    """
    line_hashes = stored(_hash_lines(docs, min_key_length))
    common_hashes = stored(
        line_hashes.groupBy("hash")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("hash")
    )
    positions_to_drop = stored(
        lookup_join(line_hashes, common_hashes, "hash", "document", "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )
    release_materialized(line_hashes, common_hashes)

    def build_result(matched_row: Column) -> Column:
        dropped_positions = F.coalesce(
            matched_row["positions"], F.array().cast("array<int>")
        )
        return let(
            _split_lines(), lambda lines: _reassemble_text(lines, dropped_positions)
        )

    return join_document_results(docs, positions_to_drop, build_result)
