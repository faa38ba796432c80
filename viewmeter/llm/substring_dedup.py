"""Deduplicate substrings by compacting the corpus's de Bruijn graph.

Each word k-gram is an *edge* from its first k - 1 words to its last k - 1, and a document is a
walk along edges. An edge is identified by its *source*, its document and position in the earliest
document that contains it. An occurrence in a later document is a *step*.

1. Edges are bucketed by hash, and occurrences outside the earliest document become steps.
2. Joining each step with the next finds the *junctions*, nodes at which a document enters or exits
   a repeated path. As in TwoPaCo (Minkin, Pham and Medvedev, 2017), the path between two junctions
   does not branch and compacts to one *unitig*, which is traversed in full or not at all.
3. A step on a unitig's first edge therefore represents a whole span. The span is removed after its
   words are verified against those at the unitig's source position.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import compress, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewmeter.llm.documents import join_document_results
from viewmeter.llm.words import (
    TokenizedTexts,
    concat_ranges,
    run_start_mask,
    text_slices,
)
from viewmeter.llm.work import estimate_partition_count, stored
from viewmeter.sources.scratch import release_materialized

# Within a task, edges and steps are matrices with one row per field of _EDGE and _STEP. ``at``
# packs a word position into its low bits; its high bits distinguish texts that share a doc_id.
_EDGE = ("hash", "doc", "at")
_STEP = ("doc", "at", "source", "source_at")
_LONGS = pa.list_(pa.int64())
_BUCKETED = pa.schema({"bucket": pa.int32()} | dict.fromkeys(_EDGE + _STEP, _LONGS))
_POSITION_BITS = 32
_CUT = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
)
_EDGES_AT_ONCE = 1 << 20
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def _deduplicate_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep each edge's occurrences in its earliest document and convert the rest to steps.

    Any earlier document is enough to confirm a duplicate, so this can run per batch and again on
    the combined output. This limits skew: a frequent edge is emitted for one document per batch.
    """
    order = np.argsort(edges[0])
    is_run_start = run_start_mask(edges[0, order])
    duplicates = order[~(is_run_start & np.roll(is_run_start, -1))]
    duplicates = duplicates[np.lexsort(edges[::-1, duplicates])]
    is_run_start = run_start_mask(edges[0, duplicates])
    sources = duplicates[is_run_start][is_run_start.cumsum() - 1]
    is_later_doc = edges[1, duplicates] > edges[1, sources]
    steps = np.vstack(
        [edges[1:, duplicates[is_later_doc]], edges[1:, sources[is_later_doc]]]
    )
    return (
        np.delete(edges, duplicates[is_later_doc], axis=1),
        steps[:, np.argsort(duplicates[is_later_doc])],
    )


def _pack_by_bucket(
    buckets: np.ndarray, records: np.ndarray, fields: tuple[str, ...]
) -> pa.RecordBatch:
    """Pack records into one row per bucket, with arrays for ``fields`` and nulls elsewhere."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    columns = dict.fromkeys(_EDGE + _STEP, pa.nulls(len(starts), _LONGS))
    for name, values in zip(fields, records):
        columns[name] = pa.ListArray.from_arrays(
            np.append(starts, len(order)), values[order]
        )
    return pa.record_batch([buckets[order[starts]], *columns.values()], _BUCKETED)


def _unpack_records(batch: pa.RecordBatch, fields: tuple[str, ...]) -> np.ndarray:
    return np.stack([batch[name].flatten().to_numpy() for name in fields])


def _emit_edges(
    batches: Iterator[pa.RecordBatch], k: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], 2 << 20):
            texts = batch[chunk]
            hashes, counts = TokenizedTexts(texts["text"]).gram_hashes(k)
            doc_ids = texts["doc"].to_numpy()
            bases = texts["base"].to_numpy()
            edges, steps = _deduplicate_edges(
                np.stack(
                    [
                        hashes.view(np.int64),
                        np.repeat(doc_ids, counts),
                        concat_ranges(bases, counts),
                    ]
                )
            )
            yield _pack_by_bucket((edges[0] >> 32) % n_buckets, edges, _EDGE)
            # Steps pass through unchanged, so they can be assigned to any bucket.
            step_buckets = np.full(
                steps.shape[1], xxhash.xxh32_intdigest(doc_ids) % n_buckets
            )
            yield _pack_by_bucket(step_buckets, steps, _STEP)


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(steps: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(np.ascontiguousarray(steps)), names=_STEP)

    edge_buffer = [np.zeros((3, 0), np.int64)]
    remaining_capacity = 2 * _EDGES_AT_ONCE
    for batch in batches:
        yield to_record_batch(
            _unpack_records(batch.filter(batch["source"].is_valid()), _STEP)
        )
        edge_buffer.append(
            _unpack_records(batch.filter(batch["hash"].is_valid()), _EDGE)
        )
        remaining_capacity -= edge_buffer[-1].shape[1]
        if remaining_capacity < 0:
            source_edges, steps = _deduplicate_edges(np.hstack(edge_buffer))
            edge_buffer = [source_edges]
            remaining_capacity = max(_EDGES_AT_ONCE, source_edges.shape[1])
            yield to_record_batch(steps)
    yield to_record_batch(_deduplicate_edges(np.hstack(edge_buffer))[1])


def _text_key(doc_col: str, at: str) -> Column:
    base = F.shiftleft(F.shiftright(at, _POSITION_BITS), _POSITION_BITS)
    return F.struct(F.col(doc_col).alias("doc"), base.alias("base"))


def _position(at: str) -> Column:
    return F.col(at) % (1 << _POSITION_BITS)


def find_junctions(steps: DataFrame) -> DataFrame:
    """Return each ``source`` and ``source_at`` where a walk enters or exits that source's path."""
    shifted_steps = steps.selectExpr(
        "doc", "at + 1 as at", "source", "source_at + 1 as source_at"
    )
    # Spark adds this filter to one side of each join; applying it to both enables shuffle reuse.
    not_null_filter = " and ".join(f"{name} is not null" for name in _STEP)
    steps, shifted_steps = (df.where(not_null_filter) for df in (steps, shifted_steps))
    entries = steps.join(shifted_steps, list(_STEP), "left_anti")
    exits = shifted_steps.join(steps, list(_STEP), "left_anti")
    return entries.union(exits).select("source", "source_at")


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _build_unitigs(texts: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    """Return each source's paths between consecutive junctions, with ``length`` and ``digest``."""

    @F.arrow_udf("array<binary>")
    def compute_digests(source_texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        digests = []
        for source_text, positions in zip(
            source_texts.cast(pa.large_binary()), boundaries
        ):
            words, paths = source_text.as_py().split(), pairwise(positions.as_py())
            digests.append(
                [_digest(words[start : end + k - 1]) for start, end in paths]
            )
        return pa.array(digests, pa.list_(pa.binary()))

    boundaries = stored(
        junctions.groupBy(_text_key("source", "source_at").alias("key"))
        .agg(F.sort_array(F.collect_set(_position("source_at"))).alias("cuts"))
        .select("key.*", "cuts")
    )
    return (
        texts.join(boundaries.hint("merge"), ["doc", "base"])
        .select("doc", "base", "cuts", compute_digests("text", "cuts").alias("digests"))
        .select(
            "doc", "base", "cuts", F.posexplode_outer("digests").alias("n", "digest")
        )
        .selectExpr(
            "doc as source",
            "base + cuts[n] as source_at",
            f"cuts[n + 1] - cuts[n] + {k - 1} as length",
            "digest",
        )
    )


def remove_spans(
    text: bytes, spans: Iterable[tuple[int, int, bytes]]
) -> tuple[int, int, bytes]:
    """Remove each ``(start, length, digest)`` span whose words match the digest.

    Return the original word count, the number of words removed, and the remaining text.
    """
    words = text.split()
    keep_mask = bytearray(b"\1" * len(words))
    for start, length, digest in spans:
        if _digest(words[start : start + length]) == digest:
            keep_mask[start : start + length] = bytes(length)
    if 0 in keep_mask:
        text = b"".join(compress(_WORD_AND_SPACE.findall(text), keep_mask)).rstrip()
    return len(words), keep_mask.count(0), text


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def process_chunk(chunk: slice) -> pa.Array:
        fields = spans[chunk].flatten().flatten()
        span_iter = zip(
            *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        )
        span_counts = spans[chunk].value_lengths().fill_null(0).to_pylist()
        rows = zip(texts[chunk].cast(pa.large_binary()).to_pylist(), span_counts)
        return pa.array(
            [remove_spans(text or b"", islice(span_iter, n)) for text, n in rows], _CUT
        )

    return pa.concat_arrays([*map(process_chunk, text_slices(texts))])


def remove_repeated_spans(
    docs: DataFrame, k: int = 13, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Deduplicate spans across documents, adding ``kept_text``, ``n_words`` and ``n_removed``.

    A word and its trailing whitespace are removed if the word is part of a ``k``-gram that also
    occurs in a document with a smaller id. Matching uses the original input, so a passage is kept
    only in its first document. Words are compared exactly, and long texts are never truncated.

    Null text is treated as empty. Duplicates within a document, or among rows that share an id,
    are kept. Rows with a null id are left unchanged and do not affect other rows. Empty input
    produces empty output. Other columns pass through unless an output column has the same name
    and overwrites them.

    Each task deduplicates the edges of about ``bucket_bytes`` of text at a time. ``docs`` is
    scanned several times and should be materialised.
    """
    total_bytes, n_ids, n_distinct_ids = docs.agg(
        F.sum(F.octet_length("text")), F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    # Distinguish texts that share an id by hash. If ids are unique, use 0 for better compression.
    variant = F.xxhash64("text") if n_ids > n_distinct_ids else F.lit(0).cast("long")
    base = F.shiftleft(
        F.shiftrightunsigned(variant, _POSITION_BITS + 1), _POSITION_BITS
    )
    key_cols = [F.col("doc_id").cast("long").alias("doc"), base.alias("base")]
    texts = docs.where("doc_id is not null and text is not null").select(
        *key_cols, "text"
    )

    n_buckets = estimate_partition_count(docs, total_bytes or 0, bucket_bytes)
    edges = texts.mapInArrow(
        lambda batches: _emit_edges(batches, k, n_buckets), from_arrow_schema(_BUCKETED)
    )
    # Assign buckets to partitions round-robin; hashing would give some twice as many as others.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = edges.repartitionById(min(n_buckets, n_partitions), "bucket").groupBy(
        "bucket"
    )
    steps = stored(
        buckets.applyInArrow(
            _deduplicate_bucket, ", ".join(f"{name} long" for name in _STEP)
        )
    )
    unitigs = stored(_build_unitigs(texts, find_junctions(steps), k))
    span = F.struct(_position("at").alias("start"), "length", "digest")
    spans = stored(
        steps.join(unitigs, ["source", "source_at"])
        .select(_text_key("doc", "at").alias("document"), span.alias("span"))
        .distinct()
        .groupBy("document")
        .agg(F.collect_list("span").alias("spans"))
    )
    release_materialized(steps, unitigs)
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "struct<n_words: long, n_removed: long, kept_text: string>"
    )
    return join_document_results(
        docs,
        spans,
        lambda result: remove_spans_udf("text", result["spans"]),
        F.struct(*key_cols),
    )
