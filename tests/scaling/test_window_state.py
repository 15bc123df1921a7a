"""Updated windows are emitted as one row per user, so each output batch holds few state entries."""

import numpy as np
import pyarrow as pa

from itemrank.kernels.recent import RECORD, as_windows, latest, serialize_per_user


def test_emits_one_row_per_user_and_empty_row_for_idle_group():
    records = latest(
        np.array([(i % 700, i, True, i, i, 3.0) for i in range(1400)], RECORD), 20
    )

    chunks = serialize_per_user(records[:0]) + serialize_per_user(records)

    assert list(map(len, chunks)) == [0] + [2 * RECORD.itemsize] * 700
    windows = pa.Table.from_batches(
        as_windows([pa.record_batch({"records": chunks})])
    ).to_pylist()
    assert {row["uid"]: row["mids"] for row in windows} == {
        uid: [uid + 700, uid] for uid in range(700)
    }
    assert not sum(map(len, as_windows([pa.record_batch({"records": chunks[:1]})])))
