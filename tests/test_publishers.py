"""The window-based publisher jobs against the poll-by-poll model in ``bruteforce``."""

from __future__ import annotations

import pytest
from tests import bruteforce
from tests.compare import _norm, diff, rows_of_spark


def _rows(dicts, cols):
    return sorted((tuple(_norm(d.get(c)) for c in cols) for d in dicts), key=repr)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_rejected_price_rows_match_model(spark, request, dataset):
    from pumpwatch.plans import records

    d = request.getfixturevalue(dataset)
    cols = ["feed", "poll_id", "seq", "stationcode", "fueltype", "reason"]
    got = rows_of_spark(records.rejected_price_rows(spark, d))
    want = _rows(bruteforce.rejected_rows(d), cols)
    assert got == want, diff(got, want)
