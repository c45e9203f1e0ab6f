"""Hand-built rows for the audit ingestion rules (all names and statements are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from grantwatch.functions.text import like_to_regex, statement_preview
from grantwatch.operators import audit as au
from grantwatch.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _events(spark, rows):
    """rows: (principal, statement, session_id, sequence_number, action_id, offset)."""
    full = []
    for p, s, sid, seq, act, off in rows:
        full.append((T0, seq, act, "SL", True, False, sid, p, p, None, None, "inst", None, None,
                     None, s, "", None, 1, 0, None, None, None, "f1.sqlaudit", off))
    return spark.createDataFrame(full, INPUT_SCHEMAS["audit_events"])


def _exceptions(spark, rows):
    return spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(rows)],
                                 INPUT_SCHEMAS["audit_exceptions"])


def test_allow_list_three_valued_logic(spark):
    exc = _exceptions(spark, [("a", "x"), ("b", None), (None, "x")])
    ev = _events(spark, [("a", "x", 60, 1, "AL", 1), ("a", "y", 60, 1, "AL", 2),
                         ("a", None, 60, 1, "AL", 3), ("b", "y", 60, 1, "AL", 4),
                         ("c", "x", 60, 1, "AL", 5), ("c", None, 60, 1, "AL", 6),
                         (None, "x", 60, 1, "AL", 7)])
    kept = {r.audit_file_offset for r in au.suppress_exceptions(ev, exc).collect()}
    assert kept == {2, 5, 6, 7}


def test_allow_list_text_rules(spark):
    # Exceptions are trimmed of spaces only; events lose CR/LF only; case and trailing spaces
    # do not matter; a multi-line exception never matches.
    exc = _exceptions(spark, [("p", "  Grant  X  "), ("P ", "a b"), ("p", "line1\r\nline2"),
                              ("p", "\ttabbed")])
    ev = _events(spark, [("p", "grant  x", 60, 1, "AL", 1), ("p", "a\nb", 60, 1, "AL", 2),
                         ("p", "a \nb", 60, 1, "AL", 3), ("p", "line1\r\nline2", 60, 1, "AL", 4),
                         ("p", " grant  x", 60, 1, "AL", 5), ("p", "tabbed", 60, 1, "AL", 6),
                         ("p", "\ttabbed", 60, 1, "AL", 7)])
    kept = {r.audit_file_offset for r in au.suppress_exceptions(ev, exc).collect()}
    assert kept == {2, 4, 5, 6}


def test_noise_filter_and_decode(spark):
    actions = spark.createDataFrame(
        [("AL", "ALTER", "X", "G"), ("AL", "ALTER", "X", "G"), ("IM ", "impersonate ", "X", "G"),
         ("TW", "ONE", "X", "G"), ("TW", "TWO", "X", "G")], INPUT_SCHEMAS["audit_actions"])
    classes = spark.createDataFrame([("SL", "SQL LOGIN")], INPUT_SCHEMAS["audit_classes"])
    ev = _events(spark, [("u", "s", 50, 1, "AL", 1), ("u", "s", 51, 1, "AL", 2),
                         ("u", "s", 51, 2, "AL", 3), ("u", "s", 51, 1, "im", 4),
                         ("u", "s", 51, 1, "ZZ", 5), ("u", "s", 51, 1, "tw  ", 6)])
    decoded = au.decode_audit_events(ev, actions, classes)
    assert decoded.count() == 7  # the code with two names doubles its event
    kept = au.filter_audit_noise(decoded)
    got = sorted((r.audit_file_offset, r.action_name) for r in kept.collect())
    assert got == [(2, "ALTER"), (6, "ONE"), (6, "TWO")]


def test_cursor_is_strict_and_shifted(spark):
    stored = spark.createDataFrame([("inst", dt.datetime(2026, 10, 1, 12, 0))],
                                   "instance string, event_time timestamp_ntz")
    instances = spark.createDataFrame([("inst", "15.0", "E", "", "S"), ("new", None, "E", "", "S")],
                                      INPUT_SCHEMAS["instances"])
    cur = {r.instance: r.cursor for r in au.audit_high_water_mark(stored, instances).collect()}
    assert cur == {"inst": dt.datetime(2026, 10, 1, 10, 0),
                   "new": dt.datetime(1990, 1, 1, 23, 59, 59)}


def test_statement_preview(spark):
    df = spark.createDataFrame([("x" * 100,), (None,), ("ab\r\n",)], "s string")
    got = [r.p for r in df.select(statement_preview("s").alias("p")).collect()]
    assert got == ["x" * 79 + " /cut", "n/a /cut", "ab\r\n /cut"]


def test_like_patterns(spark):
    df = spark.createDataFrame([("CORP\\ann",), ("corp\\bob ",), ("app_x",), ("appXx",)], "n string")

    def matches(pattern, escape=None):
        rx = like_to_regex(pattern.lower(), escape)
        return {r.n for r in df.filter(F.lower(F.rtrim("n")).rlike(rx)).collect()}

    assert matches("corp\\a%") == {"CORP\\ann"}
    assert matches("[a-c]%") == {"CORP\\ann", "corp\\bob ", "app_x", "appXx"}
    assert matches("[^c]%") == {"app_x", "appXx"}
    assert matches("app\\_%", escape="\\") == {"app_x"}
    assert matches("app_x") == {"app_x", "appXx"}  # "_" is any one character
