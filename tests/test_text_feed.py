"""Repeated lines and the per-file balance of the text feed, against brute force on built lines."""

from __future__ import annotations

from collections import defaultdict

from hackney import schema as S
from hackney.plans import text_feed as TXT


def _line(trip, pickup="2016-01-04 08:00:00", distance="1.5", fare="7.0", flag="N"):
    values = {c: None for c in S.TEXT_FIELDS}
    values.update(trip_id=trip, vendor_id="1", tpep_pickup_datetime=pickup, trip_distance=distance,
                  fare_amount=fare, store_and_fwd_flag=flag)
    return values


def test_repeats_and_balance_match_brute_force(spark):
    # made-up lines: exact repeats, a repeat differing only in an empty versus missing field,
    # a repeat in another file, and unparsable pickups
    lines = [
        ("a.csv", 2, _line("1")),
        ("a.csv", 3, _line("2", distance="0")),
        ("a.csv", 4, _line("1")),
        ("a.csv", 5, _line("1", flag="")),
        ("a.csv", 6, _line("1")),
        ("a.csv", 7, _line("3", pickup="NULL")),
        ("a.csv", 8, _line("5", flag=None)),
        ("a.csv", 9, _line("5", flag="")),
        ("b.csv", 2, _line("1")),
        ("b.csv", 3, _line("4", pickup="2016-02-30 01:00:00")),
        ("b.csv", 4, _line("4", pickup="2016-02-30 01:00:00")),
    ]
    rows = [(f, n, *[v[c] for c in S.TEXT_FIELDS]) for f, n, v in lines]
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in S.TEXT_FIELDS)
    text = spark.createDataFrame(rows, schema)

    first_seen = {}
    want = []
    for f, n, v in sorted(lines, key=lambda x: (x[0], x[1])):
        key = (f, tuple(v[c] for c in S.TEXT_FIELDS))
        if key in first_seen:
            want.append((f, n, first_seen[key]))
        else:
            first_seen[key] = n
    got = [tuple(r) for r in TXT.repeated_lines(text).collect()]
    assert got == want == [("a.csv", 4, 2), ("a.csv", 6, 2), ("b.csv", 4, 3)]

    repeats = defaultdict(int)
    for f, _, _ in want:
        repeats[f] += 1
    balance = {r.source_file: tuple(r)[1:] for r in TXT.text_feed_balance(text).collect()}
    assert balance == {"a.csv": (8, 6, 1, repeats["a.csv"]), "b.csv": (3, 1, 2, repeats["b.csv"])}
