"""Build each document's set of word shingles, ordered by ascending document frequency.

One row per shingle would be several times the size of the corpus. Instead, documents are
hash-partitioned into groups, each group shuffles its partial counts to buckets for aggregation, and
the totals are shuffled back. A shingle that occurs in every document costs one record per group.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewmeter.llm.documents import document_key
from viewmeter.llm.parcels import PARCELS, RecordShuffler, opened
from viewmeter.llm.words import TokenizedTexts, run_start_mask
from viewmeter.llm.work import estimate_partition_count

_SETS_SCHEMA = pa.schema(
    {
        "document": pa.struct({"id": pa.int64(), "version": pa.int64()}),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
    }
)
_GROUPS_PER_BUCKET = 2


def _pack_pairs(high: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    return np.asarray(high).astype(np.int64) << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _distinct_shingles(group: pa.Table, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = pc.ascii_lower(group["text"].combine_chunks())
    hashes, counts = TokenizedTexts(texts).gram_hashes(shingle_size, keep_short=True)
    sorted_hashes = map(np.sort, np.split(hashes, counts.cumsum()[:-1]))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def _count_in_group(
    group: pa.Table, shingle_size: int, bucket_shuffler: RecordShuffler
) -> pa.Table:
    """Emit each shingle's partial count to its bucket, tagged with its source group and index."""
    all_shingles = np.concatenate(_distinct_shingles(group, shingle_size))
    shingles, counts = np.unique(all_shingles, return_counts=True)
    group_id = group["group"][0].as_py()
    # 32 bits of the hash are enough to identify a shingle within its bucket. A collision only
    # overestimates its frequency, and does so consistently across documents.
    records = np.stack(
        [_pack_pairs(group_id, np.arange(len(counts))), _pack_pairs(shingles, counts)]
    )
    return pa.table(
        bucket_shuffler.send(bucket_shuffler.home_of(shingles), records, group_id)
    )


def _compute_frequency_levels(
    bucket: pa.Table, group_shuffler: RecordShuffler
) -> pa.Table:
    """Sum partial counts and return log-scaled totals to each group. Level 0 means one document."""
    (group_ids, hashes), (positions, counts) = _unpack_pairs(
        np.hstack([*opened(bucket)])
    )
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    levels = np.ceil(4 * np.log2(np.bincount(shingle_ids, counts))).astype(np.int64)
    level_records = np.stack([positions, levels[shingle_ids]])
    return pa.table(
        group_shuffler.send(group_ids, level_records, bucket["home"][0].as_py())
    )


def _summarize_set(
    shingles: np.ndarray, levels: np.ndarray, similarity: Fraction
) -> dict:
    """Compute the fields the similarity join needs for one shingle set.

    Shingles unique to the document sort first and cannot match, so they only consume prefix slots.
    For most documents the remaining prefix is empty.
    """
    size, shared = len(shingles), shingles[levels > 0]
    prefix_length = len(shared) - math.ceil(similarity * size) + 1
    if not size or prefix_length <= 0:
        return {"size": size}
    prefix_indices = np.argsort(levels[levels > 0], kind="stable")[:prefix_length]
    return {
        "size": size,
        "digest": xxhash.xxh3_128_digest(shingles),
        "shared": shared.tobytes(),
        "anchor": shared.view(np.int64)[0],
        "prefix": shared[prefix_indices].view(np.int64),
        "n_shared": len(shared),
    }


def _summarize_group(
    group: pa.Table, level_records: pa.Table, shingle_size: int, similarity: Fraction
) -> pa.Table:
    shingle_sets = _distinct_shingles(group, shingle_size)
    unique_shingles, inverse = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    levels = np.zeros(len(unique_shingles), np.uint8)
    for positions, bucket_levels in opened(level_records):
        levels[positions] = bucket_levels
    levels_per_set = np.split(
        levels[inverse], np.cumsum([*map(len, shingle_sets)])[:-1]
    )
    rows = [
        {"document": document, **_summarize_set(shingles, set_levels, similarity)}
        for document, shingles, set_levels in zip(
            group["document"].to_pylist(), shingle_sets, levels_per_set
        )
    ]
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, similarity: Fraction, group_bytes: int
) -> DataFrame:
    """Return each ``document`` with its shingle set ``size``, plus join fields if it may match.

    For those candidates, ``digest`` identifies the set, ``shared`` holds the ``n_shared`` shingles
    that also occur in other documents, and ``anchor`` is their minimum hash. ``prefix`` lists the
    rarest shared shingles in order, and is guaranteed to contain the rarest shingle that the set
    has in common with any similar set.
    """
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    group_shuffler = RecordShuffler(
        estimate_partition_count(docs, total_bytes, group_bytes)
    )
    bucket_shuffler = RecordShuffler(
        estimate_partition_count(docs, total_bytes, group_bytes * _GROUPS_PER_BUCKET)
    )
    texts = docs.select(document_key().alias("document"), "text")
    texts = texts.withColumn(
        "group", F.pmod(F.hash("document"), F.lit(group_shuffler.homes))
    )
    # Both passes over the texts reuse this shuffle.
    partitioned_texts = group_shuffler.spread(texts, "group").distinct()
    partial_counts = (
        partitioned_texts.toDF("key", "text", "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _count_in_group(group, shingle_size, bucket_shuffler), PARCELS
        )
    )
    frequency_levels = bucket_shuffler.deliver(partial_counts).applyInArrow(
        lambda bucket: _compute_frequency_levels(bucket, group_shuffler), PARCELS
    )
    return (
        partitioned_texts.groupBy("group")
        .cogroup(group_shuffler.deliver(frequency_levels))
        .applyInArrow(
            lambda group, levels: _summarize_group(
                group, levels, shingle_size, similarity
            ),
            from_arrow_schema(_SETS_SCHEMA),
        )
    )
