"""A daily replay parses the log once, and still merges each arrival day as a batch of its own."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.jobs.common import zone_for
from ledgerline.operators.changes import decoded_changes
from ledgerline.plans import replay
from ledgerline.plans.load import merged_target
from tests.helpers import rows_of


def test_daily_replay_parses_the_log_once(spark, sf_small, monkeypatch):
    zone, parsed = zone_for(spark, sf_small, "days"), []
    monkeypatch.setattr(replay, "decoded_changes", lambda *a: parsed.append(a) or decoded_changes(*a))
    days = [datetime(2026, 3, 30), datetime(2026, 3, 31)]
    spec, landing, expected = zone.spec("member"), zone.landing("member"), zone.target("member")
    after = landing.where(F.col("dw_created_date") < F.lit(days[0].isoformat()).cast("timestamp_ntz")).agg(F.max("landing_key")).first()[0]
    got = replay.replay_by_day(zone, "member", after_key=after).read(spark)
    for day in days:
        batch = landing.where((F.col("landing_key") > after) & (F.to_date("dw_created_date") == F.lit(day.date())))
        expected = merged_target(zone, "member", batch, expected, spec, day + timedelta(days=1)).drop("_inserted", "_updated", "_deleted")
    assert rows_of(got.select(expected.columns).collect()) == rows_of(expected.collect())
    assert len(parsed) == 1
