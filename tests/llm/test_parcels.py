import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from viewmeter.llm import parcels
from viewmeter.llm.parcels import PARCELS, RecordShuffler, opened


@pytest.mark.parametrize("fan_out", [4, 100])
def test_shuffles_each_record_to_its_partition_exactly_once_unchanged(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "_RECORDS_AT_ONCE", 30)
    shuffler = RecordShuffler(50)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            hashes = batch["hash"].to_numpy()
            blocks = shuffler.send(
                ids % 50, np.stack([ids, hashes]), sender=int(ids[0])
            )
            assert len(blocks) <= fan_out
            yield blocks

    def unpack_partition(partition):
        ids, hashes = np.hstack([*opened(partition)])
        return pa.table(
            {
                "id": ids,
                "hash": hashes,
                "home": pa.repeat(partition["home"][0], len(ids)),
            }
        )

    records = spark.range(0, 3000, numPartitions=7).selectExpr(
        "id", "xxhash64(id) as hash"
    )
    shuffled = shuffler.deliver(records.mapInArrow(pack_batches, PARCELS))
    shuffled = shuffled.applyInArrow(unpack_partition, "id long, hash long, home int")
    assert_rows_equal(shuffled, records.selectExpr("*", "id % 50").collect())
