"""Property-based parser tests against the standard library. Each example is a batch of values."""

import csv
import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import csv_line
from tourledger.functions.delimited import csv_fields
from tourledger.functions.parsing import parse_date, parse_money, parse_time
from tourledger.functions.payloads import is_json, payload_values
from tourledger.operators.frames import create_literal_df

few_batches = settings(max_examples=8, deadline=None, derandomize=True, database=None)
tricky_text = st.text(
    st.sampled_from('",\r\n\\:1- ') | st.characters(codec="utf-8"), max_size=8
)


def batches(strategy):
    return st.lists(strategy, min_size=30, max_size=30)


def evaluate(spark, function, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(col("text"))).collect()]


@few_batches
@given(batches(st.lists(tricky_text, min_size=1, max_size=4)), st.booleans())
def test_csv_fields_round_trip(spark, field_lists, quote_all):
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    lines = [csv_line(fields, quoting) for fields in field_lists]
    assert evaluate(spark, csv_fields, lines) == field_lists


@few_batches
@given(
    batches(
        st.dictionaries(
            tricky_text, st.none() | tricky_text | st.integers(), max_size=3
        )
    )
)
def test_payloads_round_trip_and_truncated_json_returns_null(spark, payloads):
    texts = [json.dumps(payload, ensure_ascii=False) for payload in payloads]
    assert evaluate(spark, payload_values, texts) == [
        json.loads(t, parse_int=str) for t in texts
    ]
    assert evaluate(spark, payload_values, [text[:-1] for text in texts]) == [
        None
    ] * len(texts)


@few_batches
@given(batches(st.dates(date(1600, 1, 1))))
def test_parse_date_round_trips_each_format(spark, dates):
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%B %d, %Y", "%d%b%Y"]
    texts = [day.strftime(fmt) for fmt in formats for day in dates]
    assert evaluate(spark, parse_date, texts) == dates * len(formats)


def test_parse_time_handles_every_minute_in_12_and_24_hour_formats(spark):
    times = [(hour, minute) for hour in range(24) for minute in range(60)]
    texts = [f"{hour}:{minute:02}" for hour, minute in times]
    texts += [
        f"{hour % 12 or 12}:{minute:02} {'ap'[hour // 12]}m" for hour, minute in times
    ]
    assert (
        evaluate(spark, parse_time, texts)
        == [f"{h:02}:{m:02}:00" for h, m in times] * 2
    )


@few_batches
@given(batches(st.decimals(-(10**9), 10**9, places=3)))
def test_parse_money_matches_decimal_arithmetic(spark, amounts):
    rounded_amounts = [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    ]
    expected = [amount if abs(amount) < 10**8 else None for amount in rounded_amounts]
    assert (
        evaluate(spark, parse_money, [f"${amount:,}" for amount in amounts]) == expected
    )


json_pieces = st.lists(
    st.sampled_from([*'[]{},:" 1', "null", '{"a":1}', ",null]", "x"]), max_size=3
)
json_values = st.sampled_from(['{"status":"Paid"}', "[1]", "1", "null", "{}", ""])


@settings(few_batches, max_examples=12)
@given(batches(st.tuples(json_pieces, json_values, json_pieces)))
def test_json_parsing_rejects_leading_and_trailing_content(spark, parts):
    def try_parse_json(text):
        try:
            return [json.loads(text)]
        except ValueError:
            return []

    texts = ["".join([*prefix, value, *suffix]) for prefix, value, suffix in parts]
    texts += ["".join([value, *suffix]) for _, value, suffix in parts]
    texts += ["1,2]", "[1],2]", '{"status":"Paid"},null] junk']
    assert evaluate(spark, is_json, texts) == [
        bool(try_parse_json(text)) for text in texts
    ]
    is_object = [
        any(isinstance(value, dict) for value in try_parse_json(text)) for text in texts
    ]
    assert (
        evaluate(spark, lambda text: payload_values(text).isNotNull(), texts)
        == is_object
    )
