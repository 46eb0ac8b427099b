from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundlake.schema import FX_RATES, REPORT_RUNS, STORED
from fundlake.sources.delimited import read_delimited, write_delimited
from fundlake.sources.tables import Tables
from tests.support import to_arrow_table, collect_sorted

HEADER = "fx_rate_id,rate_date,from_currency,to_currency,rate"


@pytest.mark.parametrize("spec", STORED, ids=lambda spec: spec.name)
def test_round_trip_only_changes_empty_strings_to_null(spark, odd_dir, out_dir, spec):
    df = Tables(spark, odd_dir).read(spec)
    write_delimited(df, spec, out_dir, rows_per_file=400)
    assert collect_sorted(read_delimited(spark, spec, out_dir)) == collect_sorted(
        df.replace("", None)
    )


def test_round_trip_preserves_special_characters(spark, out_dir):
    special_chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "\0", "﻿", "a"]
    texts = [
        a + b + c
        for a in special_chars
        for b in ["", *special_chars]
        for c in ["", *special_chars]
    ]
    df = spark.createDataFrame(
        to_arrow_table(REPORT_RUNS, [{"error_message": text} for text in texts])
    )
    write_delimited(df, REPORT_RUNS, out_dir)
    assert collect_sorted(
        read_delimited(spark, REPORT_RUNS, out_dir)
    ) == collect_sorted(df)


def test_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        f"{HEADER}\r\n1,2025-01-01,CHF,USD,1.5\r\n".encode()
    )
    rates = read_delimited(spark, FX_RATES, str(tmp_path), line_end="\r\n")
    assert collect_sorted(rates, "from_currency", "rate") == [("CHF", 1.5)]


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "fx_rate_id,rate_date,to_currency,from_currency,rate\n1,2025-01-01,USD,CHF,1",
        f"{HEADER},extra\n1,2025-01-01,CHF,USD,1,x",
        f"{HEADER}\n1,2025-02-30,CHF,USD,1",
        f"{HEADER}\n1,01.02.2025,CHF,USD,1",
        f"{HEADER}\none,2025-01-01,CHF,USD,1",
        f"{HEADER}\n1,2025-01-01,CHF,USD,10000000000",
        f'{HEADER}\n1,2025-01-01,CHF,USD,"1,5"',
        f"{HEADER}\n1,2025-01-01,CHF,USD",
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_delimited(spark, FX_RATES, str(tmp_path)).collect()
