import itertools
import math
import random
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiplag.operators import collapse
from shiplag.operators.frames import fill_missing_keys
from shiplag.operators.joins import lookup_join, flag_parent_exists
from shiplag.operators.months import with_median_baseline, with_month_index
from shiplag.operators.numbering import with_running_total, with_row_number
from shiplag.operators.ranking import percentiles_from_counts, top_k_rows_per_group
from shiplag.operators.upsert import insert_new, upsert
from tests.compare import assert_same_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def nulls_first(row):
    return [(value is not None, value) for value in row]


def column_minimums(rows):
    non_null_values = (
        [value for value in column if value is not None] for column in zip(*rows)
    )
    return tuple(min(values, default=None) for values in non_null_values)


def filter_by_received_time(agg_func, rows):
    received_at = agg_func(row[-1] for row in rows)
    return [row for row in rows if row[-1] == received_at]


@pytest.mark.parametrize(
    "rule, brute_force",
    [
        (collapse.smallest_values, column_minimums),
        (
            collapse.latest_values,
            lambda rows: column_minimums(filter_by_received_time(max, rows)),
        ),
        (
            collapse.latest_row,
            lambda rows: min(filter_by_received_time(max, rows), key=nulls_first),
        ),
        (
            collapse.earliest_row,
            lambda rows: min(filter_by_received_time(min, rows), key=nulls_first),
        ),
    ],
)
def test_single_pass_and_batched_deduplication_match_brute_force(
    spark, rule, brute_force
):
    rng = random.Random(1)
    timestamps = [
        datetime(1960, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 15),
    ]
    rows = [
        (
            rng.randrange(40),
            rng.choice([None, "", "a"]),
            rng.choice([None, -1, 2]),
            received_at,
        )
        for received_at in rng.choices(timestamps, k=200)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    expected = [brute_force(group) for group in rows_by_key.values()]

    def deduplicate(batch):
        columns = dict(zip(["key", "text", "number", "received_at"], zip(*batch)))
        schema = "key bigint, text string, number bigint, received_at timestamp_ntz"
        return rule(spark.createDataFrame(pa.table(columns), schema), ["key"])

    assert_same_rows(collect_sorted_rows(deduplicate(rows)), expected)
    batched_result = rule(deduplicate(rows[:90]).union(deduplicate(rows[70:])), ["key"])
    assert_same_rows(collect_sorted_rows(batched_result), expected)


def test_min_row_per_key_flags_only_conflicting_duplicates(spark):
    df = make_df(spark, id=[1, 1, 2, 2], a=[5, 5, 1, 1], b=[None, None, 0.0, None])
    assert collect_sorted_rows(collapse.min_row_per_key(df, ["id"])) == [
        (1, 5, None, False),
        (2, 1, None, True),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    fact_df = make_df(spark, key=[None, 0, 0, -1, 5, 2**63 - 1, -(2**63)], a=range(7))
    lookup_df = make_df(spark, key=[None, 0, -6, 2**63 - 1], b=list("wxyz"))
    assert collect_sorted_rows(
        lookup_join(fact_df, lookup_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


def test_flags_rows_with_existing_parent(spark):
    flagged = flag_parent_exists(
        make_df(spark, key=[1, 2, None]), "key", make_df(spark, id=[2]), "found"
    )
    assert collect_sorted_rows(flagged) == [(None, False), (1, False), (2, True)]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    keys = [-(2**63), 2**63 - 1, *random.Random(2).sample(range(10**12), 3000)]
    numbered = with_row_number(make_df(spark, key=keys), ["key"], "number")
    assert collect_sorted_rows(numbered, "number", "key") == list(
        enumerate(sorted(keys), start=1)
    )


def test_running_totals_span_partitions_with_tied_amounts(spark, configure):
    configure(NO_COALESCE_CONF)
    amounts = random.Random(3).choices([0, 0, 0, 7, 100], k=2000)
    ranked = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    totals = itertools.accumulate(amount for _, amount in ranked)
    expected = [
        (*row, rank, total, sum(amounts))
        for rank, (row, total) in enumerate(zip(ranked, totals), start=1)
    ]
    df = make_df(spark, key=range(2000), amount=amounts)
    assert collect_sorted_rows(
        with_running_total(df, [F.desc("amount"), "key"], "amount")
    ) == sorted(expected)


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(4)
    samples = {
        size: sorted(rng.choices(range(30), k=size)) for size in (1, 2, 3, 20, 21, 100)
    }
    pairs = [(size, value) for size in samples for value in samples[size]]
    grouped = make_df(spark, **dict(zip(["size", "value"], zip(*pairs)))).groupBy(
        "size", "value"
    )
    actual = percentiles_from_counts(
        grouped.count(), ["size"], "value", "count", {"a": 50, "b": 95}
    )
    assert collect_sorted_rows(actual) == [
        (
            size,
            sorted_values[math.ceil(size / 2) - 1],
            sorted_values[math.ceil(size * 95 / 100) - 1],
        )
        for size, sorted_values in samples.items()
    ]


def test_keeps_top_k_rows_per_group(spark):
    df = make_df(spark, group=[None, None, None, "a"], value=[1, 3, 2, 0])
    top_rows = top_k_rows_per_group(df, ["group"], [F.desc("value")], 2)
    assert collect_sorted_rows(top_rows) == [(None, 2, 2), (None, 3, 1), ("a", 0, 1)]


@pytest.mark.parametrize(
    "values, middle",
    [([4], 4), ([1, 3], 2), ([5, 1, 3], 2), ([1, 2, 3, 4], 2.5), ([1, 2, 4, 8, 9], 3)],
)
def test_median_baseline_is_biased_low_for_odd_counts(spark, values, middle):
    actual = with_median_baseline(make_df(spark, x=values), "x")
    assert collect_sorted_rows(actual) == [(value, middle) for value in sorted(values)]


def test_month_index_is_consecutive_and_skips_null_month(spark):
    months = with_month_index(make_df(spark, order_month=["2024-05", None, "2023-12"]))
    assert collect_sorted_rows(months) == [(None, None), ("2023-12", 0), ("2024-05", 1)]


def test_upsert_replaces_whole_rows_and_reports_action(spark):
    existing = make_df(
        spark, id=[1, 2, 3, 4], value=["a", "b", None, "d"], serial=[1, 2, 3, 4]
    )
    incoming = make_df(
        spark, id=[1, 2, 3, 5], value=["a", None, None, "e"], serial=[9, 9, 9, 9]
    )
    assert collect_sorted_rows(upsert(existing, incoming, "id", keep=["serial"])) == [
        (1, "a", 1, "unchanged"),
        (2, None, 2, "updated"),
        (3, None, 3, "unchanged"),
        (4, "d", 4, "unchanged"),
        (5, "e", 9, "inserted"),
    ]


def test_insert_new_leaves_existing_rows_unchanged(spark):
    existing = make_df(spark, id=[1], value=["a"])
    incoming = make_df(spark, id=[1, 2], value=["x", "y"])
    assert collect_sorted_rows(insert_new(existing, incoming, "id")) == [
        (1, "a", "unchanged"),
        (2, "y", "inserted"),
    ]


def test_fills_missing_keys_with_zero(spark):
    counts = make_df(spark, a=["x", "other"], b=[1, 1], n=[7, 9])
    assert collect_sorted_rows(fill_missing_keys(counts, a=["x"], b=[0, 1])) == [
        ("x", 0, 0),
        ("x", 1, 7),
    ]
