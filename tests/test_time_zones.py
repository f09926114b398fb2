"""Results do not depend on the session time zone: times are UTC wall clocks without a zone."""

from __future__ import annotations

import pytest

from paytally.plans import catalog, catalog_sql, jobs
from tests.compare import assert_same, duck

NAMES = ["payment_normalize", "stale_providers", "leaderboard_refresh", "late_arrivals", "run_overlaps",
         "ledger_dedup"]


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_zone(far_zone, sf001, name):
    assert_same(getattr(catalog, name)(far_zone, sf001), duck(sf001), getattr(catalog_sql, name.upper()),
                ordered=name == "stale_providers")


def test_cycle_in_another_zone(far_zone, sf001):
    assert_same(jobs.incremental_leaderboard(far_zone, sf001), duck(sf001), catalog_sql.INCREMENTAL_LEADERBOARD)
