"""Pure-Python reference implementation of the loading rules, used to verify the Spark loader."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal

from cardsift.sources.schemas import Feed, Field

_INTEGER_BITS = {"int": 31, "bigint": 63}


def load_file(content: str, feed: Feed) -> list[dict | None]:
    """Parse CSV content into typed records, with ``None`` in place of each rejected record."""
    reader = csv.reader(io.StringIO(content.partition("\n")[2], newline=""))
    return [_parse_record(values, feed) for values in reader if values]


def load_feed_files(uploads: list[dict], feed: Feed) -> list[dict]:
    """Return the feed's uploads in load order, each with its parsed ``records``."""
    feed_uploads = [
        upload
        for upload in uploads
        if upload["file_path"].startswith(f"{feed.folder}/")
    ]
    feed_uploads.sort(key=lambda upload: (upload["modified_at"], upload["file_path"]))
    return [
        upload | {"records": load_file(upload["content"], feed)}
        for upload in feed_uploads
    ]


def _parse_record(values: list[str], feed: Feed) -> dict | None:
    try:
        record = {
            f.name: _typed(text, f) if text else None
            for f, text in zip(feed.fields, values, strict=True)
        }
    except ValueError:
        return None
    return record if record[feed.key] is not None else None


def _typed(text: str, field: Field) -> object:
    data_type = field.data_type
    if data_type == "string":
        value = text
        is_valid = len(text) <= (field.max_length or len(text))
    elif data_type == "boolean":
        value = text.lower() == "true"
        is_valid = text.lower() in ("true", "false")
    elif data_type in ("date", "timestamp_ntz"):
        value = (
            date.fromisoformat(text)
            if data_type == "date"
            else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        )
        is_valid = str(value) == text
    elif not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        value, is_valid = None, False
    elif data_type in _INTEGER_BITS:
        value = int(Decimal(text))
        is_valid = (
            value == Decimal(text)
            and -(2 ** _INTEGER_BITS[data_type])
            <= value
            < 2 ** _INTEGER_BITS[data_type]
        )
    else:
        precision, scale = map(int, re.findall(r"\d+", data_type))
        value = Decimal(text)
        is_valid = abs(value) < 10 ** (precision - scale) and value == round(
            value, scale
        )
    if not is_valid:
        raise ValueError(text)
    return value
