"""The refetch plan against a walk over every hour."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta, timezone

import pytest

from tickcast.plans import tables as jobs
from tickcast.sources.tables import read_table

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ranges_of_missing_hours(spark, request, folder):
    d = request.getfixturevalue(folder)
    as_of = jobs.AS_OF.astimezone(timezone.utc).replace(tzinfo=None)
    covered = defaultdict(set)
    ticks = read_table(spark, d, "price_ticks").toPandas()
    for r in ticks[(ticks.price >= 0) & (ticks.timestamp < as_of)].itertuples():
        covered[r.coin_id, r.vs_currency].add(r.timestamp.floor("h").to_pydatetime())
    want = {}
    for series, hours in covered.items():
        at, start = min(hours), None
        while at <= as_of:
            missing = at < as_of and at not in hours
            if missing and start is None:
                start = at
            if not missing and start is not None:
                want[*series, start] = (at, (at - start) // HOUR, -(-(as_of - start) // (24 * HOUR)))
                start = None
            at += HOUR
    found = jobs.refetch_plan(spark, d).toPandas()
    assert {(r.coin_id, r.vs_currency, r.missing_from.to_pydatetime()): (r.missing_to.to_pydatetime(), r.hours, r.days) for r in found.itertuples()} == want
    assert len(found) == len(want) > 0
