"""Change logs decoded row by row in plain Python, as a yardstick for the jobs."""

import json
from datetime import datetime, timedelta

from ledgerline.functions.envelope import PLACEHOLDER

EPOCH = datetime(1970, 1, 1)


def moment(millis):
    return None if millis is None else EPOCH + timedelta(milliseconds=millis)


def changes_of(spark, data_dir, table, keys):
    """Every change that is no tombstone: landing key, operation, source time, order, key parts, content and arrival."""
    found = []
    for r in spark.read.parquet(f"{data_dir}/{table}_landing.parquet").collect():
        text = (r["record_content"] or "").strip(" \t\r\n")
        if len(text) < 2 or text == "null":
            continue
        meta, content = json.loads(r["record_metadata"]), json.loads(text)
        headers, key = meta.get("headers") or {}, meta.get("key") or {}

        def either(name):
            return headers[name] if headers.get(name) is not None else content.get(name)

        ts, lsn, landing_key = either("__source_ts_ms"), either("__lsn"), r[f"{table}_landing_key"]
        found.append({
            "landing_key": landing_key, "op": either("__op"), "ts": ts,
            "order": tuple((x is not None, x or 0) for x in (ts, lsn, landing_key)),
            "key": tuple(key[k] if key.get(k) is not None else content.get(k) for k in keys),
            "content": {k.upper(): v for k, v in content.items()} | {k: v for k, v in content.items()}, "arrived": r["dw_created_date"],
        })
    return found


def typed(value, data_type):
    if value is None or value == PLACEHOLDER:
        return value
    if data_type == "double":
        return float(value)
    if data_type == "bigint":
        return int(value)
    if data_type == "string" and not isinstance(value, str):
        return json.dumps(value) if not isinstance(value, bool) else str(value).lower()
    return value


def value_of(change, name, data_type):
    content = change["content"]
    return typed(content[name] if name in content else content.get(name.upper()), data_type)
