"""Small landed-topic tables built inside tests.

All rows here are made up for the tests: click messages, change events and
mirrored orders in the wire formats the jobs read.
"""

from __future__ import annotations

import datetime as dt
import json

from shopstream import schemas

UTC = dt.timezone.utc


def ms(text: str) -> int:
    """Epoch milliseconds of a 'YYYY-MM-DD HH:MM[:SS]' UTC time."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return int(dt.datetime.strptime(text, fmt).replace(tzinfo=UTC).timestamp() * 1000)


def click_message(user, channel, when_ms, browser="chrome", hits=1, **extra) -> str:
    click = {"browserType": browser, "categoryID": 1, "channelID": channel, "city": "c",
             "country": "x", "entryTime": when_ms, "leaveTime": when_ms + 1000,
             "network": "net", "produceID": 7, "province": "p", "source": "s",
             "userID": user}
    click.update(extra)
    return json.dumps({"count": hits, "message": json.dumps(click), "timestamp": when_ms})


def click_log(spark, rows):
    """rows: (seq, value) or (seq, partition, value) tuples -> a click_log table."""
    out = []
    for i, row in enumerate(rows):
        seq, partition, value = (row[0], 0, row[1]) if len(row) == 2 else row
        out.append((seq, partition, i, dt.datetime(2026, 3, 1, tzinfo=UTC), value))
    return spark.createDataFrame(out, schemas.CLICK_LOG)


def change_message(seq_file, offset, event, columns, db="mall", table="t", **extra) -> str:
    """columns: (name, value, changed) tuples."""
    body = {"logFileName": f"mysql-bin.{seq_file:06d}", "logFileOffset": offset,
            "dbName": db, "tableName": table, "eventType": event, "emptyCount": 1,
            "timestamp": 1_700_000_000_000,
            "columnValueList": [{"columnName": n, "columnValue": v, "isValid": c}
                                for n, v, c in columns]}
    body.update(extra)
    return json.dumps(body)


def change_log(spark, rows):
    """rows: (seq, value) tuples -> a change_log table."""
    out = [(seq, 0, i, "k", dt.datetime(2026, 3, 1, tzinfo=UTC), value)
           for i, (seq, value) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.CHANGE_LOG)
