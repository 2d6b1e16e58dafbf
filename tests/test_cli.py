"""End-to-end CLI tests, from synthetic CSV uploads through to export."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsift.cli import main
from cardsift.plans.catalog import JOBS
from cardsift.sources.schemas import CARDHOLDERS, INPUT_SCHEMAS, MERCHANTS, TRANSACTIONS
from tests.support.frames import at, cardholder, merchant, review, to_arrow, transaction


@pytest.fixture
def cardsift(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_triage_end_to_end_from_csv_uploads(cardsift, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"

    def upload_csv(feed, filename, *rows):
        (landing / feed.folder).mkdir(parents=True, exist_ok=True)
        with (landing / feed.folder / filename).open("w", newline="") as file:
            writer = csv.DictWriter(file, feed.columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)

    def run_triage():
        return cardsift("triage", "--landing", landing, "--output", output)

    upload_csv(CARDHOLDERS, "all.csv", cardholder())
    upload_csv(MERCHANTS, "all.csv", merchant())
    upload_csv(
        TRANSACTIONS,
        "day.csv",
        review("T1", transaction_ts=at(hours=-9), amount_usd=900),
        review("T2", merchant_id="M2"),
    )
    assert "1 judged (1 AUTO_BLOCK, 0 ESCALATE" in run_triage()

    upload_csv(MERCHANTS, "late.csv", merchant("M2"))
    assert "1 judged (0 AUTO_BLOCK, 1 ESCALATE" in run_triage()

    files_before = set(output.rglob("*.parquet"))
    assert "0 judged" in run_triage()
    assert set(output.rglob("*.parquet")) == files_before

    cardsift("compact", "--output", output)
    blocked_names_sql = "SELECT full_name FROM card_actions JOIN enriched_transactions USING (transaction_id)"
    assert "Test Person" in cardsift("query", blocked_names_sql, "--output", output)
    exported = "".join(
        path.read_text()
        for path in Path(cardsift("export", "--output", output).strip()).glob("*.csv")
    )
    assert "\nT1," in exported and "\nT2," in exported

    cardsift("reset", "--output", output)
    assert "Test Person" not in cardsift("query", blocked_names_sql, "--output", output)
    assert "2 judged" in cardsift("rejudge", "--output", output)
    assert "Test Person" in cardsift("query", blocked_names_sql, "--output", output)


def test_lists_and_runs_jobs(cardsift, spark, sample_dir, tmp_path):
    assert [line.split()[0] for line in cardsift("jobs").splitlines()] == list(JOBS)
    cardsift(
        "run", "risky_merchants", "--data", sample_dir, "--save", tmp_path / "saved"
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved")).count()
        == JOBS["risky_merchants"](spark, sample_dir).count()
    )
    with pytest.raises(SystemExit, match="keeps no tables"):
        cardsift("run", "risky_merchants", "--data", sample_dir, "--output", tmp_path)


def test_playbook_command_processes_incoming_files(cardsift, empty_dir, tmp_path):
    card_tests = [
        transaction(f"small {n}", transaction_ts=at(minutes=-n), amount_usd=1)
        for n in (1, 2, 3)
    ]
    for table, rows in {
        "card_transactions": [*card_tests, review("large", amount_usd=500)],
        "account_events": [],
    }.items():
        (tmp_path / table).mkdir()
        pq.write_table(
            to_arrow(rows, INPUT_SCHEMAS[table]), tmp_path / table / "first.parquet"
        )
    stdout = cardsift(
        "playbook",
        "--incoming",
        tmp_path,
        "--data",
        empty_dir,
        "--output",
        tmp_path / "out",
    )
    assert "AUTO_BLOCK" in stdout
