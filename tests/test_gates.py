"""The quality gate against plain SQL, and the steps that stop a run."""

from __future__ import annotations

import pytest

from helpers import duck
from tickcast.operators.quality import QualityGateError
from tickcast.plans import tables as jobs

PASSING_ROWS = """
SELECT sum(n) AS n FROM (
  SELECT count(*) AS n FROM feed_ticks GROUP BY coin_id, vs_currency
  HAVING count(*) >= 100
    AND greatest(count(*) FILTER (price IS NULL OR isnan(price)), count(*) FILTER (volume IS NULL OR isnan(volume)),
                 count(*) FILTER (market_cap IS NULL OR isnan(market_cap))) <= 0.01 * count(*)
    AND count(*) FILTER ((price < 0) OR (volume < 0) OR (market_cap < 0)) = 0)
"""


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_gate_keeps_all_rows_of_passing_series(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = duck(PASSING_ROWS, d, ["feed_ticks"])["n"].fillna(0)[0]
    if want:
        assert jobs.quality_gate_filter(spark, d).count() == want
    else:
        with pytest.raises(QualityGateError):
            jobs.quality_gate_filter(spark, d)
