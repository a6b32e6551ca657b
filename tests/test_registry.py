"""Registry stages derived by Spark against a replay of the stage log, event by event."""

from __future__ import annotations

import pytest

from tickcast.operators import registry
from tickcast.sources.tables import read_table


def replay(events):
    """Current stage and its time per (model, version)."""
    now = {}
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        if e["stage"] not in registry.VALID_STAGES:
            continue
        if e["archive_existing"] and e["stage"] in registry.ARCHIVING_STAGES:
            for (model, version), (stage, _) in list(now.items()):
                if model == e["model_name"] and version != e["version"] and stage == e["stage"]:
                    now[model, version] = ("Archived", e["event_time"])
        now[e["model_name"], e["version"]] = (e["stage"], e["event_time"])
    return now


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_version_stages_equal_a_replay(spark, request, folder):
    events = read_table(spark, request.getfixturevalue(folder), "stage_events")
    got = {(r["model_name"], r["version"]): (r["stage"], r["stage_since"]) for r in registry.version_stages(events).collect()}
    assert got == replay(events.collect())
