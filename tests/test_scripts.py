import pytest
from pyspark.errors import AnalysisException, ArithmeticException, ParseException

from shiplag.sources.scripts import (
    DisallowedStatementError,
    run_query,
    run_script,
    split_statements,
)
from tests.builders import make_warehouse


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(
        spark, order_headers=[{}, {}], shipping=[{"days_scheduled": 0.0}]
    )


def test_split_statements_ignores_semicolons_in_comments_and_quotes():
    script = "A ';\\';' /* ; /* ; */ ; */ `;`; ; -- it's; all\n B r'\\' /*+ hint */; /* done */"
    assert list(split_statements(script)) == ["A ';\\';'   `;`", "B r'\\' /*+ hint */"]


@pytest.mark.parametrize(
    "sql, columns, rows",
    [
        (
            "SELECT id AS `my id` FROM orders ORDER BY id DESC; -- newest",
            ["my id"],
            [(2,), (1,)],
        ),
        ("WITH t AS (SELECT '{;}' AS x) SELECT x, x FROM t", ["x"] * 2, [("{;}",) * 2]),
        ("SELECT count(*) AS n FROM order_headers; /* done */", ["n"], [(2,)]),
        ("SELECT max(id) AS n FROM orders; -- it's all", ["n"], [(2,)]),
    ],
)
def test_query_preserves_column_names_and_row_order(
    spark, warehouse, sql, columns, rows
):
    result = run_query(spark, warehouse, sql)
    assert result.columns == columns
    assert list(map(tuple, result.collect())) == rows


@pytest.mark.parametrize(
    "sql", ["DESCRIBE", "SHOW COLUMNS IN", "EXPLAIN SELECT * FROM"]
)
def test_metadata_statements_are_allowed(spark, warehouse, sql):
    assert "days_actual" in str(
        run_query(spark, warehouse, f"{sql} shipping").collect()
    )


def test_division_by_zero_returns_null_only_when_enabled(spark, warehouse):
    sql = "SELECT max(days_actual / days_scheduled) FROM shipping"
    assert run_query(spark, warehouse, sql, zero_divisor_is_null=True).collect() == [
        (None,)
    ]
    with pytest.raises(ArithmeticException):
        run_query(spark, warehouse, sql).collect()


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW products",
        "DROP TABLE IF EXISTS `Orders`",
        "DROP TABLE default.products",
        "SET spark.sql.ansi.enabled = false",
        "WITH t AS (TABLE products) INSERT INTO products TABLE t",
        "CREATE TEMP VIEW t AS INSERT OVERWRITE DIRECTORY 'out' USING csv TABLE products",
        "CREATE OR REPLACE TEMP VIEW products AS SELECT 1",
        "CREATE TABLE copy AS TABLE products",
        "EXECUTE IMMEDIATE 'DROP VIEW products'",
        "SELECT 1); DROP VIEW products; SELECT (1",
    ],
)
def test_write_statements_are_rejected(spark, warehouse, sql):
    with pytest.raises((DisallowedStatementError, ParseException)):
        run_query(spark, warehouse, f"{sql}; SELECT 1")


def test_script_result_is_readable_after_temp_table_cleanup(
    spark, warehouse, new_scratch
):
    script = """
        DROP TABLE IF EXISTS ids;
        CREATE TEMP TABLE ids AS SELECT id FROM orders;
        CREATE TEMPORARY VIEW doubled (n) AS SELECT 2 * id FROM ids;
        SELECT 0;
        SELECT n, n, NULL FROM doubled ORDER BY n DESC;
        DROP VIEW doubled;
        DROP TABLE ids;
    """
    assert run_script(spark, warehouse, script).collect() == [
        (4, 4, None),
        (2, 2, None),
    ]
    assert new_scratch() == ["answer.parquet"]


def test_failed_script_leaves_storage_catalog_and_config_unchanged(
    spark, warehouse, new_scratch
):
    spark.range(7).createOrReplaceTempView("mine")
    initial_state = spark.conf.getAll, spark.catalog.listTables("global_temp")
    script = """
        CREATE TEMP TABLE kept AS TABLE orders;
        CREATE TEMP TABLE mine AS TABLE orders;
        DROP TABLE mine;
        TABLE mine
    """
    with pytest.raises(AnalysisException, match="mine"):
        run_script(spark, warehouse, script)
    assert (spark.conf.getAll, spark.catalog.listTables("global_temp")) == initial_state
    assert spark.table("mine").count() == 7 and new_scratch() == []
