"""End-to-end CLI tests, from wallet registration to the data marts."""

from pathlib import Path
from unittest import mock

import pytest
from ledgerloom.cli import main
from ledgerloom.plans import forecasts
from ledgerloom.queries.catalog import get_snapshot_queries
from ledgerloom.sources.store import Store
from tests.support import A, at, rows_of


def test_load_database_uses_multiple_connections_by_default(spark, tmp_path):
    command = ["load-database", f"--warehouse={tmp_path}", "--jdbc-url=jdbc:unused"]
    with mock.patch("ledgerloom.cli.RelationalTable") as mock_table:
        assert main(command) == main([*command, "--connections=1"]) == 0
    default_connections, explicit_connections = (
        call.args[-1] for call in mock_table.call_args_list
    )
    assert default_connections > 1 and explicit_connections == 1


def test_saved_models_score_a_later_day(spark, data_root, tmp_path):
    path_options = [f"--{name}={tmp_path / name}" for name in ("warehouse", "models")]
    for day, command in (("2024-03-01", "train"), ("2024-03-20", "score")):
        assert (
            main(
                [
                    f"--seed={data_root / 'sf0.001'}",
                    f"--as-of={day}",
                    command,
                    *path_options,
                ]
            )
            == 0
        )
    model_store = Store(spark, str(tmp_path / "models"))
    for table in (
        forecasts.FAILURE_SCORES,
        forecasts.ACTIVITY_FORECAST,
        forecasts.WALLET_SEGMENTS,
    ):
        scores = [row[-1] for row in model_store.read(table).collect()]
        assert scores and None not in scores


def test_failed_check_returns_nonzero_exit_code(
    spark, awkward_snapshot, tmp_path, capsys
):
    path_options = [f"--{name}={tmp_path}" for name in ("raw", "warehouse", "marts")]
    assert main(["--seed", awkward_snapshot, "reload", *path_options]) == 1
    assert "dwh_transactions" in capsys.readouterr().out


def test_runs_query_by_name(spark, data_root, tmp_path):
    options = [f"--data={data_root / 'sf0.001'}", f"--output={tmp_path / 'top'}"]
    assert main(["query", "--name=top_wallets", *options]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="wallet_activity"):
        main(["query", "--name=unknown", *options])


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_snapshot_queries() if f"`{name}`" not in readme] == []
