"""Reviews of past runs against independent SQL, and runs that read what was ingested."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from chargeflow.plans import duckdb_sql, jobs, review_sql, reviews
from tests.builders import table
from tests.conftest import rows_of_duckdb, rows_of_spark, sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", ["run_reconciliation", "error_backlog", "charge_outcomes", "unbilled_periods", "duplicate_billing"])
def test_review_matches_sql(spark, name, scale):
    got = Counter(rows_of_spark(getattr(reviews, name)(spark, sf_dir(scale))))
    want = Counter(rows_of_duckdb(getattr(review_sql, f"{name.upper()}_SQL"), sf_dir(scale)))
    assert got and got == want, (list((want - got).items())[:2], list((got - want).items())[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["mispriced_items", "repeated_submissions", "ambiguous_accounts", "subscription_versions", "recurring_forecast"])
def test_check_matches_sql(spark, name, scale):
    if not os.path.isdir(sf_dir(scale)):
        pytest.skip("no such tables")
    got = Counter(rows_of_spark(getattr(reviews, name)(spark, sf_dir(scale))))
    want = Counter(rows_of_duckdb(getattr(duckdb_sql, f"{name.upper()}_SQL"), sf_dir(scale)))
    assert got and got == want, (len(got), len(want), list((want - got).items())[:2], list((got - want).items())[:2])


def test_run_from_ingested_tables_bills_the_same_items(spark):
    got = Counter(rows_of_spark(jobs.bill_ingested_charges(spark, sf_dir("sf0.001"))))
    assert got == Counter(rows_of_duckdb(duckdb_sql.BILL_ITEMS_SQL, sf_dir("sf0.001")))


def test_every_day_of_a_sequence_has_work(spark):
    days = jobs.run_sequence(spark, sf_dir("sf0.001"), days=2).orderBy("low").collect()
    assert len(days) == 2 and all(d["items"] + d["one_off_failures"] > 0 for d in days)


def test_backfilled_sources_had_no_cutoff(spark):
    found = jobs.backfill_cutoffs(spark, sf_dir("sf0.01"))
    known = {r.source_id for r in jobs.current_cutoffs(spark, sf_dir("sf0.01")).collect()}
    sources = {r.source_id for r in found.collect()}
    assert sources and not sources & known
