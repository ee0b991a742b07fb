import pytest

from shiplag.cli import main
from shiplag.sources.versions import read_published
from tests.builders import csv_line, line, worked_example, write_feed
from tests.compare import collect_sorted_rows


def run(command: str, *args: str, **paths: object) -> int:
    options = [f"--{name}={value}" for name, value in paths.items()]
    return main([*command.split(), *args, *options])


def test_warehouse_lifecycle_end_to_end(spark, tmp_path):
    warehouse_dir, output_dir, model_dir = (
        tmp_path / name for name in ("warehouse", "answers", "model")
    )

    def query_order_ids():
        assert (
            run(
                "sql",
                "SELECT id FROM orders",
                warehouse=warehouse_dir,
                output=output_dir,
            )
            == 0
        )
        return [
            key
            for (key,) in collect_sorted_rows(
                read_published(spark, str(output_dir), "result")
            )
        ]

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_text(
        "\n".join(map(csv_line, worked_example()))
    )
    assert run("load-csv", exports=tmp_path / "in", warehouse=warehouse_dir) == 0
    assert query_order_ids() == [1, 2, 3, 4]

    feed_path = write_feed(tmp_path / "feed.parquet", [line(order_id=6, item_id=13)])
    assert run("merge-feed", feed=feed_path, warehouse=warehouse_dir) == 0
    assert query_order_ids() == [1, 2, 3, 4, 6]
    assert run("purge", warehouse=warehouse_dir) == 0
    assert query_order_ids() == [1, 2, 3, 4]

    assert run("forecast --horizon 2", warehouse=warehouse_dir, output=output_dir) == 0
    assert read_published(spark, str(output_dir), "revenue_trend").count() == 3 + 2
    assert run("train --test-share 0", warehouse=warehouse_dir, output=model_dir) == 0
    assert (
        run(
            "score",
            feed=feed_path,
            warehouse=warehouse_dir,
            model=model_dir,
            output=output_dir,
        )
        == 0
    )
    assert collect_sorted_rows(
        read_published(spark, str(output_dir), "scored_lines"), "predicted"
    ) == [(0,)]

    assert run("reset", warehouse=warehouse_dir) == 0
    assert query_order_ids() == []


@pytest.mark.usefixtures("spark")
def test_strict_load_fails_and_logs_constraint_violation(tmp_path, caplog):
    feed_path = write_feed(tmp_path / "feed.parquet", [line(), line()])
    assert (
        run("load-feed --strict", feed=feed_path, warehouse=tmp_path / "warehouse") == 1
    )
    assert "order_items: 2 rows break 'unique'" in caplog.text


@pytest.mark.usefixtures("spark")
def test_query_and_stream_commands_print_results(small_data_dir, tmp_path, capsys):
    assert run("query late_rate_by_mode", data=small_data_dir) == 0
    assert "First Class" in capsys.readouterr().out

    write_feed(tmp_path / "landing" / "1.parquet", [line(item_id=4711)])
    assert (
        run("stream items", landing=tmp_path / "landing", output=tmp_path / "out") == 0
    )
    assert "4711" in capsys.readouterr().out


def test_stream_command_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        run("stream alerts", landing="in", output="out")
    assert "--warehouse, --model" in capsys.readouterr().err
