"""Running sums and maxima over many ranges compared with plain Python."""

from __future__ import annotations

import pytest

from quillspark.operators.ranking import prefix_max, prefix_sum

ROWS = [(-7, 4), (0, None), (1, 3), (2, 9), (5, 1), (40, 8), (41, 12), (90, None)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(spark, inclusive):
    df = spark.createDataFrame(ROWS, "at long, value long").repartition(3)
    sums = prefix_sum(df, "at", "value", "out", inclusive, range_width=4)
    most = prefix_max(df, "at", "value", "out", inclusive, range_width=4)
    earlier = {at: [v for a, v in ROWS if v is not None and (a < at or inclusive and a == at)] for at, _ in ROWS}
    assert {r["at"]: r["out"] for r in sums.collect()} == {at: sum(v) for at, v in earlier.items()}
    assert {r["at"]: r["out"] for r in most.collect()} == {at: max(v, default=None) for at, v in earlier.items()}
