"""Edge-case tests for column expressions."""

import hashlib
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df
from threadmill.feeds import FORUM, NEWS
from threadmill.functions import identity, text, times, urls


@pytest.fixture
def check(spark):
    """Assert that an expression on column `v` maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        df = create_df(spark, [(value,) for value in cases], f"v {data_type}")
        assert dict(df.select("v", expression).collect()) == cases

    return assert_cases


def test_last_segment(check):
    cases = {
        "a | b | c ": "c",
        "abc": "abc",
        "a|": "",
        "a|\t x\u3000": "x",
        "|\u200b": "\u200b",
    }
    check(text.last_segment("v"), cases | {None: None})


def test_remove_newlines_concatenates_lines(check):
    check(text.remove_newlines("v"), {"a\nb": "ab", "a\r\nb": "a\rb", None: None})


def test_has_text(check):
    check(
        text.has_text("v"),
        {" x": True, "": False, " \u3000\xa0\n": False, "\u200b": True},
    )


def test_words_tokenizes_before_lowercasing(check):
    cases = {
        "EV6_전기차, İx ½ 2.0🚗": ["ev6", "전기차", "İx".lower(), "2", "0"],
        "!": [],
    }
    check(text.words("v"), cases)


def test_normalize_nfc(check):
    values = [
        "plain",
        "전기차",
        unicodedata.normalize("NFD", "전기차 é"),
        "가\u11a8",
        "🚗",
        "",
    ]
    expected = {value: unicodedata.normalize("NFC", value) for value in values}
    check(text.normalize_nfc("v"), expected | {None: None})
    check(text.normalize_nfc("v"), {"nothing to compose": "nothing to compose"})


def test_prefix_url_concatenates_without_resolving(check):
    cases = {
        "/p": "https://f/p",
        "": "https://f",
        "https://g/p": "https://fhttps://g/p",
    }
    check(urls.prefix_url(lit("https://f"), "v"), cases)


def test_fill_day_template(check):
    cases = {"{day}/%s/{day}": "20240229/%s/20240229", "fixed": "fixed"}
    check(urls.fill_day_template("v", lit("20240229")), cases)


def test_extract_host(check):
    cases = {"https://a.b/c://d": "a.b", "x://a?b ": "a?b ", "a.b/c": "", "x:///": ""}
    check(urls.extract_host("v"), cases)


def test_board_uses_first_matching_query_parameter(check):
    cases = {
        "/r?board=a&board=b": "a",
        "/r?keyboard=x&board=b#c": "b",
        "/r?board=&board=b": "",
        "/r?no=1#board=b": "",
        "/board=a": "",
    }
    check(urls.board("v"), cases)


def test_extracted_links_end_at_any_whitespace(check):
    cases = {
        "https://a\u3000xhttps://b,https://c http://d": [
            "https://a",
            "https://b,https://c",
        ]
    }
    check(urls.extract_links("v"), cases)


def test_fingerprint_is_sha256_of_concatenated_parts(check):
    concatenated = identity.concat_identity_parts(lit("제목"), "v", lit("댓글"))
    expected = hashlib.sha256("제목본문댓글".encode()).hexdigest()
    check(identity.fingerprint(concatenated), {"본문": expected, None: None})


def test_digest_distinguishes_field_boundaries_and_nulls(spark):
    values = [None, "", "a", "ab", "b", ":", "-1", "1:a", "a:1"]
    pairs = create_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        pairs.select(identity.digest("a", "b")).dropna().distinct().count()
        == len(values) ** 2
    )


def test_batch_day_handles_leap_day(check):
    check(times.batch_day("v", NEWS.lag_days), {date(2024, 3, 1): "20240229"}, "date")
    check(times.batch_day("v", FORUM.lag_days), {date(2024, 3, 10): "20240310"}, "date")


def test_week_starts_on_monday(check):
    monday = date(2024, 3, 4)
    check(times.week_start("v"), {monday: monday, date(2024, 3, 10): monday}, "date")


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        times.date_range(date(2024, 3, 2), date(2024, 3, 1))


def test_parses_forum_timestamps(check):
    invalid = [
        None,
        "",
        "어제",
        "2024.02.30 10:15",
        "2024.02.17 24:00",
        "0000.01.01 00:00",
    ]
    invalid += [
        "2024.02.17 09:00\n",
        " 2024.02.17 09:00",
        "2024.2.17 9:00",
        "2024-02-17 09:00",
    ]
    valid = {"2024.03.10 02:30": datetime(2024, 3, 10, 2, 30)}
    check(
        times.parse_display_time("v", FORUM.post_time), valid | dict.fromkeys(invalid)
    )
    valid = {"99.12.31 23:59": datetime(2099, 12, 31, 23, 59)}
    check(
        times.parse_display_time("v", FORUM.comment_time),
        valid | dict.fromkeys(invalid),
    )


def test_parses_news_timestamps_with_twelve_hour_clock(check):
    cases = {
        "2024.02.17. 오전 12:05": datetime(2024, 2, 17, 0, 5),
        "2024.02.17. 오후 12:12": datetime(2024, 2, 17, 12, 12),
        "2024.03.10. 오후 1:05": datetime(2024, 3, 10, 13, 5),
        "2024.02.17. 오후 03:05": None,
        "2024.02.17. 오전 0:05": None,
        "2024.02.17. 오후 13:05": None,
    }
    check(times.parse_display_time("v", NEWS.post_time), cases)


def test_epoch_minutes_ignore_daylight_saving(check):
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)]
    cases = {ts: (ts - datetime(1970, 1, 1)).total_seconds() // 60 for ts in timestamps}
    check(times.epoch_minute("v"), cases, "timestamp_ntz")
