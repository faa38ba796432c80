"""Shuffle small integer records in compressed blocks, which is much cheaper than shuffling rows.

There is about one record per word in the corpus. Blocks are only efficient when they hold many
records, so each task writes to at most ``_FAN_OUT`` destinations. If there are more buckets than
that, blocks pass through intermediate shuffle stages, each of which regroups the records into
narrower bucket ranges. The ``home`` column identifies a block's destination bucket or bucket range.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from viewmeter.llm.words import run_start_mask

_SCHEMA = pa.schema({"home": pa.int32(), "lane": pa.int32(), "packed": pa.binary()})
PARCELS = from_arrow_schema(_SCHEMA)

_FAN_OUT = 4096
_RECORDS_AT_ONCE = 1 << 20


def _compress_records(records: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress the fields. Sorted fields compress very well."""
    deltas = records.copy()
    deltas[:, 1:] -= records[:, :-1]
    byte_planes = deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(bytes([len(records)]) + byte_planes.tobytes(), 1)


def opened(blocks: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Decompress each block and yield its records as a matrix with one row per field."""
    for compressed in blocks["packed"]:
        payload = zstandard.decompress(compressed.as_py())
        byte_planes = np.frombuffer(payload, np.uint8, offset=1).reshape(
            payload[0], 8, -1
        )
        yield byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0].cumsum(
            axis=1
        )


def _build_shuffle_blocks(
    bucket_ids: np.ndarray, records: np.ndarray, lane: int, span: int
) -> pa.RecordBatch:
    """Build one block per range of ``span`` buckets.

    Blocks are salted with ``lane % span`` to keep the groups in intermediate stages small.
    """
    range_ids = bucket_ids // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(range_ids[order]))
    sorted_records = (np.vstack([bucket_ids, records]) if span > 1 else records).take(
        order, axis=1
    )
    compressed = [*map(_compress_records, np.split(sorted_records, starts, axis=1)[1:])]
    return pa.record_batch(
        [range_ids[order[starts]], [lane % span] * len(starts), compressed], _SCHEMA
    )


def _relay_blocks(blocks: DataFrame, span: int) -> DataFrame:
    def regroup_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers, num_buffered = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            while buffers:
                records = np.hstack(buffers.popitem()[1])
                yield _build_shuffle_blocks(
                    records[0], records[1:], key[1].as_py(), span
                )

        for batch in batches:
            for records in opened(batch):
                buffers[len(records)].append(records)
                num_buffered += records.shape[1]
                if num_buffered >= _RECORDS_AT_ONCE:
                    yield from flush()
                    num_buffered = 0
        yield from flush()

    return blocks.groupBy("home", "lane").applyInArrow(regroup_blocks, PARCELS)


class RecordShuffler:
    """Shuffle records into ``num_buckets`` buckets. Routing is deterministic on task retries."""

    def __init__(self, num_buckets: int):
        self.homes = num_buckets
        num_hops = max(1, math.ceil(math.log(num_buckets, _FAN_OUT)))
        self._spans = [
            math.ceil(num_buckets ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]

    def home_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to bucket IDs using their upper 32 bits."""
        return ((hashes.view(np.uint64) >> 32) * np.uint64(self.homes) >> 32).astype(
            np.int64
        )

    def send(
        self, bucket_ids: np.ndarray, records: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Encode a record matrix as ``PARCELS`` rows; ``sender`` is any well-distributed salt."""
        return _build_shuffle_blocks(bucket_ids, records, sender, self._spans[0])

    def spread(self, df: DataFrame, home: str) -> DataFrame:
        """Assign buckets to partitions round-robin, using the bucket ID column ``home``.

        Hash partitioning would give some partitions twice as many buckets as others.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionById(min(self.homes, num_partitions), home)

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle and group blocks by destination bucket, ready to decode with :func:`opened`."""
        for span in self._spans[1:]:
            blocks = _relay_blocks(blocks, span)
        return self.spread(blocks, "home").groupBy("home")
