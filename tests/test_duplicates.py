"""Tests for deduplication by uuid and ts, with and without splitting hot device keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetgauge.operators.crowds import find_dedup_candidates
from fleetgauge.operators.duplicates import (
    DEDUP_TTL_MS,
    drop_duplicates,
    assign_bounded_lanes,
    count_kept_per_uuid,
    with_dedup_verdicts,
)
from fleetgauge.operators.frames import union_by_name
from fleetgauge.operators.lanes import assign_lanes
from fleetgauge.session import configured
from fleetgauge.sources.tables import ARRIVAL_ORDER, MEASUREMENTS
from tests import plain
from tests.fleet import DEVICES, MINUTE, make_delivery
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    at,
    create_df,
    to_sorted_rows,
)

# Each case is one device: (uuid, ts, milliseconds, expected verdict) in order of arrival.
CASES = {
    "redelivery": [("a", 1, 0, "kept"), ("a", 2, 1, "dup_uuid")],
    "resend": [("a", 1, 0, "kept"), ("b", 1, 0, "dup_ts")],
    "dropped uuid stays free": [
        ("a", 1, 0, "kept"),
        ("b", 1, 1, "dup_ts"),
        ("b", 2, 2, "kept"),
    ],
    "dropped ts stays free": [
        ("a", 1, 0, "kept"),
        ("a", 9, 1, "dup_uuid"),
        ("b", 9, 2, "kept"),
    ],
    "uuid goes first": [
        ("a", 1, 0, "kept"),
        ("b", 2, 1, "kept"),
        ("b", 1, 2, "dup_uuid"),
    ],
    "memory ends": [
        ("a", 1, 0, "kept"),
        ("a", 1, 599_999, "dup_uuid"),
        ("a", 1, 600_000, "kept"),
    ],
}


def generate_colliding_deliveries(seed: int) -> list:
    """Generate deliveries with varied uuid and ts collisions per device and many tied arrivals."""
    rng = random.Random(seed)
    cardinalities = [
        (1, 1),
        (1, 400),
        (400, 1),
        (6, 6),
        (300, 300),
        (40, 300),
        (300, 40),
        (5_000, 100),
    ]
    return [
        make_delivery(
            device_index * 1_000 + n,
            rng.randrange(40) * MINUTE,
            uuid=f"u{rng.randrange(uuid_count)}",
            ts=rng.randrange(ts_count),
            device=DEVICES[device_index],
        )
        for device_index, (uuid_count, ts_count) in enumerate(cardinalities)
        for n in range(250)
    ]


def test_dedup_verdicts_for_known_cases(spark, any_size):
    steps = [(name, *step) for name, case in CASES.items() for step in case]
    rows = [
        make_delivery(n, ms, uuid=uuid, ts=ts, device=("acme", name))
        for n, (name, uuid, ts, ms, _) in enumerate(steps)
    ]
    verdicts_df = with_dedup_verdicts(
        create_df(spark, rows[::-1], MEASUREMENTS.schema), ["delivery_id"]
    )
    assert_same_rows(
        verdicts_df.drop("duplicate_of"),
        [(n, step[-1]) for n, step in enumerate(steps)],
    )


def test_colliding_keys_match_reference_implementation(spark, any_size):
    rows = generate_colliding_deliveries(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        verdicts_df = with_dedup_verdicts(
            create_df(spark, rows, MEASUREMENTS.schema), ["delivery_id"]
        )
        assert_same_rows(verdicts_df, plain.classify_duplicates(rows))


def test_deduplicates_chain_of_dependent_rows(spark, any_size):
    rows = [make_delivery(n, n, uuid=f"u{n // 2}", ts=(n + 1) // 2) for n in range(600)]
    deduped_df = drop_duplicates(create_df(spark, rows, MEASUREMENTS.schema))
    assert_same_rows(deduped_df, rows[::2])


def test_removes_exact_duplicate_rows(spark, any_size):
    rows = [
        row._replace(uuid=f"u{row.delivery_id}")
        for row in generate_colliding_deliveries(2)
    ]
    deduped_df = drop_duplicates(
        create_df(spark, rows * 2, MEASUREMENTS.schema), by_uuid=False
    )
    assert_same_rows(deduped_df, plain.deduplicate_rows(rows))


def test_ttls_are_evaluated_independently(spark):
    rows = generate_colliding_deliveries(3)
    ttls = {"short": MINUTE, "long": 25 * MINUTE}
    counts = count_kept_per_uuid(
        create_df(spark, rows, MEASUREMENTS.schema), ttls
    ).collect()
    for name, ttl_ms in ttls.items():
        expected = Counter(
            (row.uuid, *row.device) for row in plain.deduplicate_rows(rows, ttl_ms)
        )
        assert +Counter({row[:3]: row[name] for row in counts}) == expected


def test_dedup_candidates_include_all_retained_rows(spark):
    rng, ttls = random.Random(9), [7, 5_000, 40_000]
    rows = [
        row._replace(arrived_at=at(rng.randrange(3_000) * rng.choice([1, 50])))
        for row in generate_colliding_deliveries(4)
    ]
    with configured(spark, LARGE_DATA_CONFIG):
        candidates = set(
            to_sorted_rows(
                find_dedup_candidates(
                    create_df(spark, rows, MEASUREMENTS.schema), ARRIVAL_ORDER, ttls
                )
            )
        )
    assert len(candidates) < len(rows)
    for ttl_ms in ttls:
        assert set(plain.deduplicate_rows(rows, ttl_ms)) <= candidates


def test_rejects_zero_ttl(spark):
    with pytest.raises(ValueError, match="longer than zero"):
        drop_duplicates(
            create_df(spark, [make_delivery(1)], MEASUREMENTS.schema), memory_ms=0
        )


@pytest.mark.parametrize(
    "hot_row",
    [
        pytest.param(lambda n: make_delivery(n, n), id="busy device"),
        pytest.param(
            lambda n: make_delivery(n, n, uuid=f"u{n // 2}"), id="every uuid reused"
        ),
        pytest.param(
            lambda n: make_delivery(n, n % 10, uuid="same", ts=1), id="storm of copies"
        ),
        pytest.param(lambda n: make_delivery(n, n % 10, ts=1), id="frozen clock"),
        pytest.param(
            lambda n: make_delivery(n, n % 10, uuid="same"), id="one uuid for all"
        ),
        pytest.param(
            lambda n: make_delivery(n, n * 3_001, uuid="same", ts=1),
            id="copies for an hour",
        ),
        pytest.param(
            lambda n: make_delivery(n, n * 3_001, ts=1), id="frozen for an hour"
        ),
    ],
)
def test_lane_size_is_bounded_for_hot_device(spark, hot_row):
    background_rows = [
        make_delivery(-n - 1, n, device=("other", f"d{n % 200}")) for n in range(2_000)
    ]
    df = create_df(
        spark, background_rows + [hot_row(n) for n in range(1_000)], MEASUREMENTS.schema
    )
    with configured(spark, LARGE_DATA_CONFIG):
        lanes_df = assign_bounded_lanes(df, ARRIVAL_ORDER, [DEDUP_TTL_MS]).select(
            "_lane"
        )
        assert max(Counter(to_sorted_rows(lanes_df)).values()) <= 10


def test_chains_of_different_hot_devices_use_separate_lanes(spark):
    chained_rows = [
        make_delivery(
            1_000 * device_index + n,
            n,
            uuid=f"u{n // 2}",
            ts=(n + 1) // 2,
            device=device,
        )
        for device_index, device in enumerate(DEVICES[:3])
        for n in range(600)
    ]
    df = create_df(spark, chained_rows, MEASUREMENTS.schema)
    with configured(spark, LARGE_DATA_CONFIG):
        lanes_df = union_by_name(
            *(part_df for part_df in assign_lanes(df) if part_df is not None)
        )
        deduped_df = drop_duplicates(df)
    lane_customers = to_sorted_rows(lanes_df.select("_lane", "customer_id").distinct())
    assert len(lane_customers) == len({lane for lane, _ in lane_customers})
    assert_same_rows(deduped_df, plain.deduplicate_rows(chained_rows))
