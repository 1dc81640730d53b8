"""Column functions on the edge cases that the obvious Spark call gets wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from kindred.functions import codes as K
from kindred.functions import contact as C


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_zero_pad_never_truncates(spark):
    assert _one(spark, ["123", "1234567", "000123", None, ""], K.zero_pad) == [
        "000123", "1234567", "000123", None, "000000"]


def test_prefixed_key_plain_digits(spark):
    assert _one(spark, [123, None], K.prefixed_key, "bigint") == ["A123", None]
    assert _one(spark, [123.0, 75380100.0], lambda c: K.prefixed_key(c, dtype=T.DoubleType()), "double") == [
        "A123", "A75380100"]
    assert _one(spark, ["123.0", "123"], lambda c: K.prefixed_key(c, dtype=T.StringType()), "string") == [
        "A123", "A123"]


def test_key_digits_rejects_malformed(spark):
    assert _one(spark, ["A5000123", "A5000123 ", "a5000123", "A", "A12.0", None], K.key_digits) == [
        5000123, None, None, None, None, None]


def test_code_prefix_keeps_leading_zeros(spark):
    assert _one(spark, ["074201", "7538", None], lambda c: K.code_prefix(c, 4)) == ["0742", "7538", None]
    assert _one(spark, [75380100.0], lambda c: K.code_prefix(c, 6, T.DoubleType()), "double") == ["753801"]


def test_trailing_cutoff_leap_day():
    assert K.trailing_cutoff(dt.date(2000, 2, 29)) == 19990228
    assert K.trailing_cutoff(dt.date(2019, 3, 20)) == 20180320


def test_postal_split(spark):
    df = spark.createDataFrame([(x,) for x in ["12345", "12345-6789", "12345-6789-0", "", None, "12345-"]], "p string")
    got = [(r[0], r[1]) for r in df.select(C.zip_code("p"), C.zip4("p")).collect()]
    assert got == [("12345", None), ("12345", "6789"), ("12345", "6789"), (None, None), (None, None), ("12345", "")]


def test_state_and_country_codes(spark):
    df = spark.createDataFrame(
        [("Ohio", "United States"), ("OHIO", ""), ("OH", ""), ("OH", "CAN"), ("ON", None),
         ("District of Columbia", None), ("Ohio ", None)],
        "s string, c string",
    )
    st = C.state_code("s")
    got = [tuple(r) for r in df.select(st, C.infer_country(C.blank_to_null(C.country_code("c")), st)).collect()]
    assert got == [("OH", "USA"), ("OHIO", None), ("OH", "USA"), ("OH", "CAN"), ("ON", None),
                   ("District of Columbia", None), ("Ohio ", None)]


def test_title_case_letter_runs(spark):
    values = ["O'BRIEN AUTO-CARE", "JOE'S 3RD ST", None, "", "  mixed CASE  ", "ÉLAN café"]
    assert _one(spark, values, C.title_case) == [
        "O'Brien Auto-Care", "Joe'S 3Rd St", None, "", "  Mixed Case  ", "Élan Café"]


def test_phone_format(spark):
    values = ["(920) 555-0123", "1.920.555.0123", "0205550123", "920-555-0123 x45", "555-0123", None, "",
              "Not Available", "\tNotAvailable\n", "0000000000"]
    assert _one(spark, values, C.format_phone) == [
        "920-555-0123", "1-920-555-0123", "20-555-0123", "92-055-501-2345", "Not Available", "NotAvailable",
        "NotAvailable", "NotAvailable", "NotAvailable", "00"]


def test_spreadsheet_text_doubles_quotes(spark):
    assert _one(spark, ["00123", 'a"b', ""], C.spreadsheet_text) == ['="00123"', '="a""b"', '=""']


def test_whitespace_only(spark):
    assert _one(spark, [" ", "\t", "", "a ", " ", None], C.is_whitespace_only) == [
        True, True, False, False, True, None]
