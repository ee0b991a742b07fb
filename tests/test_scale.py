"""Tests for the physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shiplag import open_warehouse
from shiplag.catalog import named_queries
from shiplag.classifier.lines import labelled_lines, training_lines
from shiplag.load import merge
from shiplag.load.purge import purge_months
from shiplag.load.tables import build_departments
from shiplag.reports import grains, mart, revenue
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import materialize
from tests.builders import line, make_feed

QUERIES = named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("audits", "forecast", "reports")
]

# Simulate cluster scale: disable automatic broadcast joins and treat a few KB as a large partition.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def skewed(spark, data_root):
    """Return a warehouse where one customer, order and product each have a third of the rows."""
    warehouse = open_warehouse(spark, str(data_root / "sf0.1"))

    def with_hot_keys(table_name, *keys):
        skewed_columns = {
            key: F.when(F.pmod(F.hash("id", F.lit(key)), 3) == 0, 1).otherwise(
                F.col(key)
            )
            for key in keys
        }
        return materialize(
            warehouse[table_name].withColumns(skewed_columns).repartition(8), table_name
        )

    return warehouse.replace(
        order_headers=with_hot_keys("order_headers", "customer_id"),
        order_items=with_hot_keys("order_items", "order_id", "product_id"),
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_have_no_cartesian_joins_or_python_udfs(
    spark, small_data_dir, plan_of, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(plan_of(QUERIES[name](spark, small_data_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", str(plans)
    )


def category_lines(warehouse):
    lines = grains.order_lines(warehouse, grains.products_with_category(warehouse))
    return lines.select("order_id", "category_name", "order_region", "delay_days")


@pytest.mark.parametrize(
    "build, hot_keys",
    [
        (revenue.line_revenue, {"product_id", "order_id"}),
        (training_lines, {"product_id", "order_id", "customer_id"}),
        (mart.order_line_mart, {"product_id", "order_id", "customer_id"}),
        (
            lambda warehouse: purge_months(warehouse, ["2022-01"]).order_items,
            {"order_id"},
        ),
        (category_lines, {"product_id", "order_id"}),
        (
            lambda warehouse: labelled_lines(warehouse).drop("item_id"),
            {"product_id", "order_id"},
        ),
    ],
    ids=[
        "line revenue",
        "training lines",
        "mart",
        "purge",
        "category lines",
        "patterns",
    ],
)
def test_hot_key_joins_use_skew_optimization(
    skewed, configure, plan_of, build, hot_keys
):
    configure(SIMULATED_CLUSTER_CONF)
    df = build(skewed)
    checksum = df.agg(F.bit_xor(F.xxhash64(*df.columns)))
    checksum.collect()
    plan = plan_of(checksum)
    assert hot_keys <= set(re.findall(r"Join\(skew=true\) \[~(\w+)#", plan))
    assert "Broadcast" not in plan


def test_order_totals_use_partial_aggregation_before_shuffle(
    skewed, configure, plan_of
):
    configure(SIMULATED_CLUSTER_CONF)
    plan = plan_of(grains.order_totals(skewed))
    assert re.search(
        r"Exchange hashpartitioning\(order_id#.*\n.*partial_sum\(revenue", plan
    )
    assert plan.count("Exchange") == 5


@pytest.mark.parametrize(
    "name, exchanges", [("category_region_delay", 10), ("department_scorecard", 8)]
)
def test_per_order_aggregations_reuse_order_shuffle(
    spark, data_dir, configure, plan_of, name, exchanges
):
    configure(SIMULATED_CLUSTER_CONF)
    assert plan_of(QUERIES[name](spark, data_dir)).count("Exchange") == exchanges


def test_revenue_at_risk_prunes_order_date_column(spark, small_data_dir, plan_of):
    assert "order_date" not in plan_of(
        QUERIES["revenue_at_risk"](spark, small_data_dir)
    )


def test_small_feed_merges_without_shuffling_existing_rows(
    spark, skewed, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    feed = make_feed(spark, [line()])
    orders = merge.merge_orders(feed, skewed.order_headers, skewed.customers)
    items = merge.append_order_items(feed, skewed.order_items, skewed.order_headers)
    for merged in (orders, items):
        assert "hashpartitioning" not in plan_of(
            merged.where("action IN ('updated', 'unchanged')")
        )


def test_load_uses_column_pruning_and_predicate_pushdown(
    spark, small_data_dir, plan_of
):
    plan = plan_of(build_departments(read_feed(spark, small_data_dir)), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema.replace(":string", "")
        == "payment_type,department_id,department_name,order_id"
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(department_name\)", plan)


@pytest.mark.parametrize(
    "name, step",
    [
        ("top_quantity_items", r"TakeOrderedAndProject\(limit=10"),
        ("worst_category_regions", r"TakeOrderedAndProject\(limit=15"),
        ("worst_products_per_market", r"WindowGroupLimit .* 15, Partial"),
    ],
)
def test_top_k_queries_apply_limit_per_partition(
    spark, small_data_dir, plan_of, name, step
):
    assert re.search(step, plan_of(QUERIES[name](spark, small_data_dir)))
