from tallyhouse.operators.landing import validate_lines
from tests.support import at, rows_of, table

# Synthetic CSV lines, most of them intentionally invalid.
EXPECTED_OUTCOMES = {
    "1,2,app_open,2024-02-29 23:59:59,,{}": "accepted",
    '"1","-2","","","",""': "accepted",
    "9223372036854775807,002,,,,a\\": "accepted",
    "": "malformed",
    "1,2,,,": "malformed",
    "1,2,,,,,": "malformed",
    '1,2,,,,"open': "malformed",
    '1,2,,,,a"b': "malformed",
    '1,2,,,,"a"b': "malformed",
    '1,2,,,,"a\\"b"': "malformed",
    '1,2,,,, "a"': "malformed",
    "9223372036854775808,2,,,,": "bad_value",
    "1, 2,,,,": "bad_value",
    "1,+2,,,,": "bad_value",
    "1,2,,2023-02-29 00:00:00,,": "bad_value",
    "1,2,,2024-07-01T00:00:00,,": "bad_value",
    "1,2,,2024-07-01 00:00:60,,": "bad_value",
    ",2,,,x,": "bad_value",
    '1,"",,,,': "missing_key",
}


def validate_event_lines(spark, *raw_lines):
    lines = [
        {"feed": "events", "line_no": n, "line_text": text}
        for n, text in enumerate(["header", *raw_lines], 1)
    ]
    other_feed_line = {"feed": "purchases", "line_no": 2, "line_text": "x"}
    return validate_lines(
        table(spark, "landing_lines", *lines, other_feed_line), "events"
    )


def test_each_line_gets_first_matching_outcome(spark):
    assert (
        dict(
            rows_of(
                validate_event_lines(spark, *EXPECTED_OUTCOMES), "line_text", "outcome"
            )
        )
        == EXPECTED_OUTCOMES
    )


def test_fields_are_preserved_for_accepted_lines_and_null_otherwise(spark):
    lines = validate_event_lines(
        spark, '1,2, a ,2024-03-10 02:30:00,,"' + '"",' * 50_000 + '"', "1,,b,,,"
    )
    assert rows_of(lines, "event_id", "event_type", "event_at", "metadata_json") == [
        (None, None, None, None),
        (1, " a ", at("2024-03-10 02:30"), '",' * 50_000),
    ]
