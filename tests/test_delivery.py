"""Delivery of routed events against a plain walk through the logs."""

import pytest

from tidemark.operators import events as ev
from tidemark.plans import delivery
from tidemark.sources.tables import Tables
from tidemark.streaming import routing


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_outcomes_match_a_walk_through_the_logs(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    traces = [r for r in ev.published_traces(t.monitor_logs).collect() if r.readable]
    runs, subjects = ev.trigger_runs(t.monitor_logs).collect(), {r.subject for r in ev.trigger_subjects(t.event_routes).collect()}

    def of(logs, r):
        return [x for x in logs if None not in (r.event_time, r.subject) and (x.event_time, x.subject) == (r.event_time, r.subject)]

    expected = []
    for r in routing.route(routing.distinct_messages(t.queue_messages), t.event_routes).where("reason IS NULL").collect():
        published, started = of(traces, r), of(runs, r)
        outcome = "started" if started else "not_published" if not published else "not_started" if r.subject in subjects else "no_trigger"
        times = [min((x.time_generated for x in found), default=None) for found in (published, started)]
        expected.append((r.queue, r.message_id, r.event_type, r.subject, r.event_time, *times, len({x.trigger_time for x in started} - {None}), outcome))
    found = [tuple(r) for r in delivery.queue_event_delivery_audit(spark, f"{data_dir}/{sf}").collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert len({r[-1] for r in found}) > 1
