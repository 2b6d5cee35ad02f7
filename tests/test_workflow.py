import shutil
from datetime import datetime

import pytest

from seasonkeep import cli
from tests.compare import assert_same_rows
from tests.seasons import write_files

RUN_TIME = datetime(2025, 2, 3, 4, 5, 6)
LABEL_HEADER = "RenewalInSubsequentSeason"


def test_cli_builds_from_custom_csv_dialect_and_detects_target_leakage(
    warehouse, tmp_path, capsys, caplog
):
    # Synthetic input files in which age leaks the label.
    files = {
        "resorts_1.txt": ["Resort Key;Resort;State", "1;Alder;CO"],
        "guests_1.txt": [
            f"Customer Key;Age;{LABEL_HEADER};State",
            "1;30;y;CO",
            "2;60;n;CO",
        ],
        "visits_1.txt": [
            "Visit Key;Resort Key;Customer Key;Visit Start Date;Visit End Date",
            *[f"{key};1;{key};05.01.2024;07.01.2024" for key in (1, 2)],
        ],
        "purchases_1.txt": [
            "Purchase Key;Visit Key;Customer Key;Purchase Date;Purchase Product"
        ],
    }

    def run_cli(*command):
        exit_code = cli.main(["--warehouse", warehouse.root, *command])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    dialect = ["--separator", ";", "--time-pattern", "dd.MM.yyyy", "--strict"]
    assert (
        run_cli("build", "--files", write_files(tmp_path / "in", files), *dialect)[0]
        == 0
    )
    assert "|max_trip_length|0.0|3.0|3.0|" in run_cli("profile", "numeric")[1]
    assert "|1|30|true|CO|" in run_cli("preview", "guests", "--order-by", "age")[1]
    exit_code, output = run_cli("audit")
    assert exit_code == 1 and "|7|age|corr_with_target|-1.0|fail|" in output
    assert "leakage: age" in caplog.text


def test_cli_runs_streams_and_queries(warehouse, worked_dir, tmp_path):
    (tmp_path / "purchases").mkdir()
    shutil.copy(f"{worked_dir}/purchases.parquet", tmp_path / "purchases")
    for command in (
        ["stream", "--landing", str(tmp_path)],
        ["query", "--tables", worked_dir],
    ):
        assert (
            cli.main(["--warehouse", warehouse.root, *command, "customer_purchases"])
            == 0
        )
    stream_df, batch_df = map(
        warehouse.read, ["customer_purchases", "customer_purchases_result"]
    )
    assert_same_rows(stream_df, batch_df)
