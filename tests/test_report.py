"""Report rendering: escaping, layout and independence from partitioning (made-up names)."""

import datetime as dt
import re
from grantwatch.plans.series import RunSeries
from grantwatch.sources.tables import Tables


def test_digest_is_independent_of_partitioning(spark, odd):
    def bodies():
        s = RunSeries(Tables(spark, odd))
        return {(r.instance, r.run_id): (r.subject, r.body) for r in s.reports.collect()}

    first = bodies()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = bodies()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second
    subject, body = next(iter(first.values()))
    assert subject.startswith("[") and " SECURITY REPORT OF 2026-" in subject
    assert body.startswith("<html><head><style>") and body.endswith("</body></html>")


def test_outbox_matches_counts_and_recipients(spark, sf001):
    from grantwatch import jobs
    from grantwatch.sources.tables import Tables
    outbox = {(r.instance, r.run_id): r for r in jobs.report_outbox(spark, sf001).collect()}
    counts = RunSeries(Tables(spark, sf001)).counts.collect()
    recipients = {r.instance: r.report_recipients
                  for r in Tables(spark, sf001).instances.collect()}
    want = {(c.instance, c.run_id) for c in counts
            if c.server_changes + c.database_changes + c.audit_events > 0
            and recipients.get(c.instance)}
    assert set(outbox) == want
    by_run = {(c.instance, c.run_id): c for c in counts}
    for key, mail in outbox.items():
        c = by_run[key]
        assert mail.recipients == recipients[key[0]] and mail.body_format == "HTML"
        assert mail.subject == f"[{key[0]}] SECURITY REPORT OF {c.as_of:%Y-%m-%d}"
        assert ("Server level permission changes" in mail.body) == (c.server_changes > 0)
        assert ("Database level permission changes" in mail.body) == (c.database_changes > 0)
        assert (f"Latest audit events (total {c.audit_events})" in mail.body) == \
            (c.audit_events > 0)
        rows = c.server_changes + c.database_changes + min(c.audit_events, 10)
        assert mail.body.count("<tr><td") == rows + _summary_rows(mail.body)


def _summary_rows(body):
    marker = "Audit event summary"
    if marker not in body:
        return 0
    return body.split(marker, 1)[1].count("<tr><td")
