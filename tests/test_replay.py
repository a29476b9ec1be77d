"""Recovery of quarantined messages whose numbers were sent as text."""

from __future__ import annotations

import json
import re

import pytest

from rivulet.plans import messages
from rivulet.streaming import jobs
from tests import brute_events as B

COLUMNS = ["topic", "partition", "offset", "id", "name", "price", "tags", "time"]
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
#: Made-up payloads, and the event that each becomes (None: stays in quarantine).
PAYLOADS = [
    ('{"id":"7","name":"a","price":"12.50","tags":["x",null,1.5],"time":3}', (7, "a", 12.5, ["x", None, "1.5"], 3)),
    ('{"id":1,"price":"1e2","time":"-5","other":{"k":1,"k":2}} tail', (1, None, 100.0, None, -5)),
    ('{"id":"x","id":"8","name":"say \\"hi\\"\\n","tags":[{"a":1}]}', (8, 'say "hi"\n', None, ['{"a":1}'], None)),
    ('{"id":"1","tags":"no","tags":["last"]}', (1, None, None, ["last"], None)),
    ('{"id":"1","tags":["first"],"tags":"no"}', None),
    ('{"id":"1","tags":"[1]"}', None),
    ('{"id":"1.0"}', None), ('{"id":"9223372036854775808"}', None), ('{"id":" 1"}', None), ('{"id":"1\\n"}', None),
    ('{"id":""}', None), ('{"price":"NaN"}', None), ('{"price":"free","id":"1"}', None), ('{"time":true}', None),
    ('{"id":"null"}', None), ('{"id":{"a":1,"a":2}}', None), ('{"id":"01"}', None), ('{"id":"1"', None), (None, None),
]


def recovered(raw):
    """The event of a rejected payload, by the rules' plain form."""
    reason, fields = B.screen(raw)
    if reason != "bad_field":
        return None
    for key in ("id", "price", "time"):
        if isinstance(fields.get(key), str) and NUMBER.fullmatch(fields[key]):
            fields[key] = json.loads(fields[key])
    reason, fields = B.screen(json.dumps(B._plain(B._Obj(fields.items()))).encode())
    return None if reason else B.decode(fields, default_price=False)


def test_replay_of_odd_payloads_adds_each_record_once(spark, tmp_path):
    rows = [("t", 0, i, None, text and text.encode()) for i, (text, _) in enumerate(PAYLOADS)]
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    sent = spark.createDataFrame(rows + rows[:3], schema).selectExpr("*", "cast(null as binary) key")
    quarantine = messages.quarantined(messages.E.screen(sent))
    assert quarantine.count() == len(rows) + 3
    for _ in range(2):
        rest = jobs.replay_quarantine(quarantine, str(tmp_path / "events"))
        found = {r.offset: (r.id, r.name, r.price, r.tags, r.time)
                 for r in jobs.read_replayed_events(spark, str(tmp_path / "events")).collect()}
        assert found == {i: event for i, (_, event) in enumerate(PAYLOADS) if event}
        assert jobs.read_replayed_events(spark, str(tmp_path / "events")).count() == len(found)
    assert rest.columns == quarantine.columns
    assert rest.distinct().count() == len(rows) - len(found)
    assert {r.offset for r in rest.collect()} == {i for i, (_, event) in enumerate(PAYLOADS) if not event}


def test_replay_of_nothing(spark, sf001, tmp_path):
    jobs.replay_quarantine(messages.quarantine_rejected_messages(spark, sf001).limit(0), str(tmp_path / "events"))
    assert jobs.read_replayed_events(spark, str(tmp_path / "events")).count() == 0
