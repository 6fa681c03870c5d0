"""Live counts that go on where the last run ended."""

import os

import pytest
from rotaflow.sources.tables import Tables
from rotaflow.streaming import live


@pytest.fixture
def export(spark, tmp_path):
    """Adds an export of made-up states, each ``(email, state, start, end)``, to a tables folder."""
    source = str(tmp_path / "agent_states.parquet")

    def add(*rows):
        full = [(email, "chat", state, 0, True, start, end, "1800", "Home", None) for email, state, start, end in rows]
        spark.createDataFrame(full, live.STATE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return source

    return add


FIRST = [("a@x.test", "Available", "2026-03-02 09:00:00", "2026-03-02 09:30:00"), ("b@x.test", "Available", "2026-03-02 09:10:00", "2026-03-02 09:20:00")]
LATER = [("a@x.test", "Available", "2026-03-03 09:00:00", "2026-03-03 09:40:00"), ("a@x.test", "Available", "2026-03-03 09:05:00", "2026-03-03 09:06:00")]
COUNTS = [("02 09:00", 2), ("03 09:00", 1), ("03 09:30", 1)]


def counted(counts):
    return sorted((f"{r.window_start:%d %H:%M}", r.agents) for r in counts.collect())


def test_running_counts_rewrite_only_the_days_that_new_exports_touch(spark, sf001, tmp_path, export):
    source, out = export(*FIRST), tmp_path / "live"
    query = live.start_live_state_counts(spark, source, Tables(spark, sf001).employees, str(tmp_path / "presence"), str(out), str(tmp_path / "checkpoint"), "1 second")
    try:
        query.processAllAvailable()
        first = sorted(os.listdir(out / "day=2026-03-02"))
        export(*LATER)
        query.processAllAvailable()
    finally:
        query.stop()
    assert counted(spark.read.parquet(str(out))) == COUNTS
    assert sorted(os.listdir(out / "day=2026-03-02")) == first
