"""Tests for deduplication when a tenant changes tier."""

from __future__ import annotations

import random

from fleetgauge.operators import duplicates
from fleetgauge.plans.tier_history import tier_handover_duplicates
from fleetgauge.sources.tables import DEVICE_KEY, MEASUREMENTS
from tests import plain
from tests.fleet import HOT, MINUTE, make_delivery
from tests.support import assert_same_rows, at, create_df, rows_read, write_tables
from tests.test_duplicates import generate_colliding_deliveries

TENANT = HOT[0]
TIER_CHANGE = (1, TENANT, "heavy", at(MINUTE))


def test_scopes_are_deduplicated_independently(spark, any_size):
    rows = generate_colliding_deliveries(3)
    rng = random.Random(3)
    tier_by_row = {row: rng.choice(["light", "heavy"]) for row in rows}
    deduped_globally = set(plain.deduplicate_rows(rows))
    tier_groups = plain.group_by_key(rows, tier_by_row.get).values()
    deduped_per_tier = {
        row for group in tier_groups for row in plain.deduplicate_rows(group)
    }
    assert deduped_globally - deduped_per_tier and deduped_per_tier - deduped_globally

    schema = f"{MEASUREMENTS.schema}, tier string"
    deduped_df = duplicates.drop_duplicates(
        create_df(spark, [(*row, tier_by_row[row]) for row in rows], schema),
        keep=["delivery_id"],
        scopes={"one": DEVICE_KEY, "tiers": (*DEVICE_KEY, "tier")},
    )
    expected = [
        (row.delivery_id, row in deduped_globally, row in deduped_per_tier)
        for row in deduped_globally | deduped_per_tier
    ]
    assert_same_rows(deduped_df, expected)


def test_global_and_per_tier_dedup_share_input_scans(spark, tmp_path):
    rows = [make_delivery(n, n * 100) for n in range(2_000)]
    data_dir = write_tables(tmp_path, measurements=rows, tier_changes=[TIER_CHANGE])
    # Two scans look up the tiers, two deduplicate, and three count the outcomes.
    assert (
        rows_read(spark, lambda: tier_handover_duplicates(spark, data_dir)) // len(rows)
        == 7
    )


def test_handles_nulls_duplicate_ids_and_tier_changes_without_traffic(
    spark, any_size, tmp_path
):
    duplicate_row = make_delivery(4, 3 * MINUTE)
    rows = [
        make_delivery(1, 0, uuid="again", ts=1),
        make_delivery(2, 2 * MINUTE, uuid="again", ts=1),
        make_delivery(3, 11 * MINUTE, uuid="again", ts=1),
        duplicate_row,
        duplicate_row,
        make_delivery(5, 4 * MINUTE, device=(TENANT, ""))._replace(
            uuid="", api_ingest_ts=None
        ),
        make_delivery(6, 5 * MINUTE, device=(TENANT, ""))._replace(uuid=""),
        make_delivery(7, 5 * MINUTE, device=(None, "d")),
        make_delivery(8, 2 * MINUTE, device=("reused id", "a")),
        make_delivery(8, 3 * MINUTE, device=("reused id", "b")),
    ]
    changes = [
        TIER_CHANGE,
        TIER_CHANGE,
        (2, "idle", "medium", at(0)),
        (3, "idle", None, at(MINUTE)),
        (4, "reused id", "heavy", at(0)),
    ]
    data_dir = write_tables(tmp_path, measurements=rows, tier_changes=changes)
    assert_same_rows(
        tier_handover_duplicates(spark, data_dir),
        [
            (TENANT, at(MINUTE), "light", "heavy", 5, 2, 2, 1),
            ("idle", at(0), "light", "medium", 0, 0, 0, 0),
            ("idle", at(MINUTE), "medium", "light", 0, 0, 0, 0),
            # Verdicts are joined by ID, so both rows match two global and two per-tier verdicts.
            ("reused id", at(0), "light", "heavy", 8, 0, 0, 0),
        ],
    )
