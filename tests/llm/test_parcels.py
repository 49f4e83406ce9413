"""Direct and two-stage shuffles deliver records intact to their groups."""

import numpy as np
import pytest

from holdfast.llm import parcels
from holdfast.llm.batches import map_stream
from holdfast.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records
from tests.support import assert_rows_equal

NUMBER_DTYPE = np.dtype([("number", "i8")])


@pytest.mark.parametrize(
    ("direct_groups", "parcels_per_batch"), [(400, 400), (399, 20)]
)
def test_shuffle_routes_records_to_correct_groups(
    spark, monkeypatch, direct_groups, parcels_per_batch
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_GROUPS", direct_groups)
    shuffle = RecordShuffle(spark, NUMBER_DTYPE, expected=2_000, group_size=5)

    def pack_batches(batches):
        for batch in batches:
            for numbers in (batch["id"].to_numpy(), np.zeros(0, np.int64)):
                yield shuffle.send(make_records(NUMBER_DTYPE, number=numbers), numbers)

    def format_group(records):
        return {"numbers": [str(sorted(records["number"].tolist()))]}

    packed = map_stream(
        spark.range(2_000, numPartitions=5), pack_batches, PACKED_RECORDS_SCHEMA
    )
    assert packed.count() == 5 * parcels_per_batch
    expected = [(str(list(range(group, 2_000, 400))),) for group in range(400)]
    assert_rows_equal(shuffle.reduce(packed, format_group, "numbers string"), expected)
