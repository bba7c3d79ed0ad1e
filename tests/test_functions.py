import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import aes_decrypt, concat_ws, lit, unhex

from wardledger.functions import dates, labels, text
from wardledger.plans.followup import aes_token


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def time(value: str):
    return lit(value).cast("timestamp_ntz")


def test_placeholder_timestamps_are_detected_by_date(evaluate):
    timestamps = [
        time(value)
        for value in ("0001-01-01 09:00:00", "2001-01-01 23:59:59", "2001-01-02", None)
    ]
    assert evaluate(*map(dates.is_real, timestamps)) == [False, False, True, False]
    assert evaluate(*map(dates.real_day, timestamps)) == [
        None,
        None,
        date(2001, 1, 2),
        None,
    ]
    assert evaluate(*map(dates.format_day, timestamps)) == [
        "0001-01-01",
        "2001-01-01",
        "2001-01-02",
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    start = time("2025-09-28 02:00:00")
    end = time("2025-09-28 04:00:00.9")
    one_hour_later = (start + dates.interval_literal(timedelta(hours=1))).cast("string")
    assert evaluate(dates.seconds_between(start, end), one_hour_later) == [
        7200,
        "2025-09-28 03:00:00",
    ]


def test_address_formatting_handles_null_parts(evaluate):
    parts = [lit("a"), lit(None), lit("c")]
    null_parts = [lit(None).cast("string")] * 3
    assert evaluate(
        text.format_compact_address(*parts), text.format_compact_address(*null_parts)
    ) == ["a, c", ""]
    assert evaluate(
        text.format_positional_address(*parts),
        text.format_positional_address(*null_parts),
    ) == ["a--c", "--"]


def test_plain_number_strips_only_trailing_fractional_zeros(evaluate):
    numbers = [
        lit(Decimal(value)) for value in ("100.00", "0.50", "1.25", "10.05", "100")
    ]
    assert evaluate(*map(text.plain_number, numbers)) == [
        "100",
        "0.5",
        "1.25",
        "10.05",
        "100",
    ]


def test_only_empty_or_all_space_strings_are_blank(evaluate):
    assert evaluate(
        *(text.is_non_blank(lit(value)) for value in ("", "  ", "\t", " 1"))
    ) == [False, False, True, True]


def test_matching_ignores_case_but_not_unicode_form_or_trailing_newlines(evaluate):
    texts = ["KHỎE", unicodedata.normalize("NFD", "khỏe"), "khỏe\n", "kh.e"]
    matches = (text.equals_ignoring_case(lit(value), "Khỏe") for value in texts)
    assert evaluate(*matches) == [True, False, False, False]
    assert evaluate(text.contains_ignoring_case(lit("z0010"), "Z00.0")) == [False]


def test_canonical_names(evaluate):
    names = [lit(unicodedata.normalize("NFD", "  LÊ   Ân ")), lit(None).cast("string")]
    assert evaluate(*map(text.canonical, names)) == ["lê ân", None]


def test_unknown_gender_label_differs_between_reports(evaluate):
    codes = [lit(code).cast("int") for code in (1, 2, 3, None)]
    assert evaluate(*map(labels.ledger_gender, codes)) == ["Nam", "Nữ", "Nam", "Nam"]
    assert evaluate(*map(labels.recorded_gender, codes)) == ["Nam", "Nữ", "", ""]


def test_result_link_is_null_for_null_patient_id_regardless_of_encoder(evaluate):
    links = (
        text.result_link(
            lit(id_).cast("long"), "p/", lambda value: concat_ws("", value)
        )
        for id_ in (7, None)
    )
    assert evaluate(*links) == ["p/7", None]


def test_aes_token_decrypts_to_original_value(evaluate):
    key = "made-up test key"
    decrypted = aes_decrypt(unhex(aes_token(lit("42"), key)), lit(key), lit("ECB"))
    assert evaluate(decrypted.cast("string")) == ["42"]


def test_bill_is_unpaid_only_when_cashed_at_is_null_or_min_timestamp(evaluate):
    timestamps = [
        None,
        "0001-01-01 00:00:00",
        "0001-01-01 00:00:01",
        "2001-01-01",
        "2025-03-05",
    ]
    assert (
        evaluate(*(labels.cashed_status(time(value)) for value in timestamps))
        == ["Chưa nộp"] * 2 + ["Đã nộp"] * 3
    )
