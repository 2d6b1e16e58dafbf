"""Check upload loading against a plain Python reference implementation. Malformed records are synthetic."""

from __future__ import annotations

import csv
import os
import tracemalloc
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO, StringIO
from itertools import count

import pytest

from cardsift.plans import loading
from cardsift.sources.schemas import (
    CARDHOLDERS,
    FEEDS,
    FRAUD_CASES,
    MERCHANTS,
    TRANSACTIONS,
    Feed,
    Field,
)
from tests.support.frames import (
    NOON,
    assert_same_rows,
    collect_column_by_key,
    get_expected_rows,
    read_table,
    write_tables,
)
from tests.support.plain_loader import load_feed_files

LOAD_JOBS = {
    "load_transactions": TRANSACTIONS,
    "load_customers": CARDHOLDERS,
    "load_merchants": MERCHANTS,
    "load_fraud_cases": FRAUD_CASES,
}


def get_accepted_records(uploads, feed):
    return [
        record | {"file_path": f["file_path"]}
        for f in load_feed_files(uploads, feed)
        for record in f["records"]
        if record
    ]


def get_load_counts(file):
    rejected_count = file["records"].count(None)
    return {
        "file_path": file["file_path"],
        "rows_loaded": len(file["records"]) - rejected_count,
        "rows_rejected": rejected_count,
    }


def get_expected_triage_after_uploads(data_dir, output_dir):
    """Return the expected triage rows after loading the uploads.

    Existing rows are timestamped before the initial build in the queue merge SQL, and uploaded rows after it.
    """
    uploads = read_table(data_dir, "landing_files")
    load_seqs = count(10**12)
    tables = {}
    for feed in FEEDS:
        tables[feed.table] = [
            row | {"loaded_at": datetime(2020, 1, 1)}
            for row in read_table(data_dir, feed.table)
        ]
        tables[feed.table] += [
            row | {"loaded_at": datetime(2030, 1, 1), "load_seq": next(load_seqs)}
            for row in get_accepted_records(uploads, feed)
        ]
    combined_dir = write_tables(output_dir, **tables)
    origin_by_action = {"INSERTED": "NEW", "UPDATED": "REJUDGED", "UNCHANGED": "KEPT"}
    queue = {
        row["transaction_id"]: {
            "amount_usd": row["amount_usd"],
            "origin": origin_by_action[row["merge_action"]],
        }
        for row in get_expected_rows(combined_dir, "queue_merge")
    }
    verdict_columns = (
        "transaction_id",
        "parsed_decision",
        "confidence",
        "pattern_matched",
    )
    return [
        {name: row[name] for name in verdict_columns} | queue[row["transaction_id"]]
        for row in get_expected_rows(combined_dir, "decision_upsert")
    ]


class TestJobsAgainstPlainPython:
    @pytest.fixture(scope="class", params=["sample_dir", "awkward_dir"])
    @classmethod
    def data_dir(cls, request):
        return request.getfixturevalue(request.param)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, data_dir, start_jobs):
        return start_jobs(spark, data_dir)

    @pytest.fixture
    def result(self, results, name):
        return results[name].result().to_pylist()

    @pytest.fixture
    def uploads(self, data_dir):
        return read_table(data_dir, "landing_files")

    @pytest.mark.parametrize("name", ["triage_from_files"])
    def test_end_to_end_triage_matches_reference(self, result, data_dir, tmp_path):
        assert {row["origin"] for row in result} == {"NEW", "REJUDGED", "KEPT"}
        assert_same_rows(result, get_expected_triage_after_uploads(data_dir, tmp_path))

    @pytest.mark.parametrize("name", ["stream_ingest"])
    def test_files_load_exactly_once_across_restarts(self, result, uploads):
        assert_same_rows(
            result,
            [
                get_load_counts(f) | {"feed": feed.folder}
                for feed in FEEDS
                for f in load_feed_files(uploads, feed)
            ],
        )

    @pytest.mark.parametrize("name", LOAD_JOBS)
    def test_accepted_records_match_reference(self, result, uploads, name):
        assert result
        assert_same_rows(result, get_accepted_records(uploads, LOAD_JOBS[name]))

    @pytest.mark.parametrize("name", ["rejected_records"])
    def test_invalid_records_are_rejected_with_a_reason(self, result, uploads):
        files = [file for feed in FEEDS for file in load_feed_files(uploads, feed)]
        rejected_positions = [
            (f["file_path"], n)
            for f in files
            for n, record in enumerate(f["records"], 1)
            if record is None
        ]
        assert sorted((row["file_path"], row["record_no"]) for row in result) == sorted(
            rejected_positions
        )
        content_by_path = {file["file_path"]: file["content"] for file in files}
        assert all(
            row["reason"] and row["record"] in content_by_path[row["file_path"]]
            for row in result
        )

    @pytest.mark.parametrize("name", ["load_history"])
    def test_load_history_covers_last_hour(self, result, uploads):
        cutoff = max(upload["modified_at"] for upload in uploads) - timedelta(hours=1)
        recent_files = [
            f
            for f in load_feed_files(uploads, TRANSACTIONS)
            if f["modified_at"] >= cutoff
        ]
        assert_same_rows(
            result,
            [
                get_load_counts(f)
                | {"loaded_at": f["modified_at"], "rows_parsed": len(f["records"])}
                for f in recent_files
            ],
        )


def create_name_value_feed(data_type="string", max_length=None):
    return Feed(
        "pairs", "pairs", (Field("name"), Field("value", data_type, max_length))
    )


PARSING_CASES = {
    "int": (
        {"7": 7, "-007": -7, "7.00": 7, "2147483647": 2**31 - 1},
        ["7.5", "2147483648", "+7", " 7", "7e0", "7.", "٧"],
    ),
    "decimal(5,2)": (
        {
            "1.5": Decimal("1.5"),
            "-999.990": Decimal("-999.99"),
            "100": 100,
            "0" * 50 + "1": 1,
        },
        ["1.005", "1000", ".5", "1,5", "NaN", "1.5\n"],
    ),
    "boolean": ({"TRUE": True, "fAlSe": False}, ["t", "1", "yes", "TRUE "]),
    "timestamp_ntz": (
        {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
        [
            "2025-02-29 00:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 00:00:60",
            "2025-01-01",
            "2025-01-01 00:00:00.0",
        ],
    ),
}


def test_archived_uploads_support_arbitrary_paths(spark, tmp_path):
    paths = [
        f"transactions/{'取引' * 170}.csv",
        "transactions/_late/../.b.csv",
        "transactions//",
    ]
    uploads = [
        {"file_path": path, "modified_at": NOON, "content": "header\nT1" + "," * 14}
        for path in paths
    ]
    loaded_df = loading.load_transactions(
        spark, write_tables(tmp_path, landing_files=uploads)
    )
    assert collect_column_by_key(
        loaded_df, "transaction_id", "file_path"
    ) == dict.fromkeys(paths, "T1")
