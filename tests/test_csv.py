"""Tests for reading directories of CSV exports. All file contents are synthetic, and malformed lines are intentional."""

import csv
import gzip
import random

import pytest

from shelfcast.operators import csv_parsing
from shelfcast.sources import csv_exports
from tests.helpers import to_records


def test_rejected_line_reports_first_failed_check(spark, tmp_path):
    header = "Date,Units Sold,Discount"
    expected_reasons = {
        'bad,"1': "open_quote",
        "2021-01-01,1": "field_count",
        "2021-01-01,1,1,": "field_count",
        "2021-02-30,x,1": "bad_date",
        "2021-1-1,1,1": "bad_date",
        header: "bad_date",
        "2021-01-01, 1,1": "bad_number",
        "2021-01-01,2147483648,1": "bad_number",
        "2021-01-01,1,1000": "bad_number",
        "2021-01-01,1,0.125": "bad_number",
    }
    (tmp_path / "export.csv").write_text(
        "\n".join([header, *expected_reasons, "#N/A,-0,999.99"])
    )
    parsed_df = csv_parsing.parse_lines(csv_exports.read_lines(spark, str(tmp_path)))
    assert {
        row["line_text"]: row["reason"]
        for row in to_records(csv_parsing.rejected_lines(parsed_df))
    } == expected_reasons
    assert csv_parsing.accepted_rows(parsed_df).count() == 1
