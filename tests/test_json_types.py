"""Fields and types inside JSON documents, against a plain walk and with mixed types resolved."""

import datetime
import json
import os
from collections import defaultdict

import pandas as pd
from tributary.plans import fixtures

DAY = datetime.datetime(2024, 1, 1)
BODIES = ['{"a": [{"n": 1, "s": "x"}, {"n": "2"}, {"n": null}], "e": [], "f": 1.5}', '{"a": [{"n": 7, "o": {"k.k": true}}], "e": {"why": "no"}, "f": 2}',
          '[1]', 'not JSON', None, '{}']


def test_schema_drift_is_that_of_a_plain_walk(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = defaultdict(list)

    def walk(value, path, at):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        if path:
            found[path, kind].append(at)
        for key, inner in value.items() if isinstance(value, dict) else ():
            walk(inner, f"{path}.{key}".strip("."), at)
        for inner in value if isinstance(value, list) else ():
            walk(inner, path + "[]", at)

    rows = pd.read_parquet(f"{folder}/api_responses.parquet").query("http_status == 200")
    for row in rows.itertuples():
        walk(json.loads(row.body), "", (row.requested_at, row.request_id))
    got = fixtures.fixture_schema_drift(spark, folder).toPandas()
    for column in ("first_seen_at", "last_seen_at"):
        got[column] = got[column].dt.tz_localize(rows["requested_at"].dt.tz)
    want = {(*field, len(seen), len(set(seen)), min(seen)[0], max(seen)[0]) for field, seen in found.items()}
    assert set(got.itertuples(index=False, name=None)) == want
