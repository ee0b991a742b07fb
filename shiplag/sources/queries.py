"""Entry points for CSV staging, warehouse reset and ad-hoc SQL on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.sources.archive import read_archive, restore_exports
from shiplag.sources.csv_export import stage_export
from shiplag.sources.scripts import run_query, run_script
from shiplag.sources.storage import scratch_dir
from shiplag.sources.warehouse import (
    describe_warehouse,
    open_warehouse,
    publish_warehouse,
    reset_warehouse,
)

ASSORTMENT_BY_SEGMENT = """
WITH baskets AS (
    SELECT item.order_id, department_name, category_name,
           sum(product_price * quantity) AS revenue
    FROM products AS product
    JOIN categories AS category ON category.id = product.category_id
    JOIN departments AS department ON department.id = product.department_id
    JOIN order_items AS item ON item.product_id = product.id
    GROUP BY ALL
),
deliveries AS (
    SELECT order_id, segment, delivery_status
    FROM shipping
    JOIN order_headers AS header ON header.id = shipping.order_id
    JOIN customers AS customer ON customer.id = header.customer_id
)
SELECT department_name, category_name, segment,
       count(*) AS order_count,
       count_if(delivery_status = 'Late delivery') AS late_order_count,
       sum(revenue) AS revenue
FROM baskets JOIN deliveries USING (order_id)
GROUP BY ALL
"""

WORST_RATIO_BY_MODE = """
-- Same Day has 0 scheduled days; its orders get no ratio.
CREATE TEMP TABLE ratios AS
SELECT shipping_mode, days_actual / days_scheduled AS ratio
FROM orders
JOIN shipping ON shipping.order_id = orders.id
JOIN customers ON customers.id = orders.customer_id;

CREATE TEMP TABLE peaks AS
SELECT shipping_mode, max(ratio) AS max_ratio FROM ratios GROUP BY shipping_mode;

SELECT shipping_mode,
       count(*) AS order_count,
       count_if(ratio IS NULL) AS unrated_orders,
       max(max_ratio) AS max_ratio,
       count_if(ratio = max_ratio) AS orders_at_max
FROM ratios JOIN peaks USING (shipping_mode)
GROUP BY shipping_mode;

DROP TABLE peaks;
DROP TABLE ratios;
"""


def csv_stage_records(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Restore the archived exports as CSV files, stage them and return the staged records."""
    export_dir = restore_exports(read_archive(spark, data_dir))
    staging = stage_export(spark, export_dir, staging_dir or scratch_dir(spark))
    return staging.records.drop("file_name", "received_at")


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a warehouse reset by resetting a scratch copy and describing the result."""
    copy_dir = scratch_dir(spark)
    publish_warehouse(spark, open_warehouse(spark, data_dir), copy_dir)
    reset_warehouse(spark, copy_dir)
    return describe_warehouse(spark, copy_dir)


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, sql: str = ASSORTMENT_BY_SEGMENT
) -> DataFrame:
    """Run a SQL query (default: orders and revenue by department, category and segment)."""
    return run_query(spark, open_warehouse(spark, data_dir), sql)


def warehouse_sql_script(
    spark: SparkSession, data_dir: str, script: str = WORST_RATIO_BY_MODE
) -> DataFrame:
    """Run a SQL script (default: maximum ratio of actual to scheduled days by shipping mode)."""
    return run_script(spark, open_warehouse(spark, data_dir), script)
