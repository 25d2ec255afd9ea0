"""Edge-case tests for column expressions. Addresses and card numbers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tourledger.functions import delimited, derived, parsing, payloads, rules, text
from tourledger.model.tables import (
    CLIENTS,
    INVOICES,
    CHAUFFEUR_BOOKINGS,
    TRAVELERS,
    USERS,
)
from tourledger.operators.frames import create_literal_df

MARCH_7 = date(2025, 3, 7)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that a column function maps each input to its expected value, with ANSI on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(column_fn, expected):
        input_df = create_literal_df(
            spark, [(value,) for value in expected], "given string"
        ).repartition(1)
        assert (
            dict(input_df.select("given", column_fn(col("given"))).collect())
            == expected
        )

    return assert_outputs


def test_names_and_emails_are_stripped_of_unicode_whitespace(check):
    check(
        text.clean_name,
        {"\tana\xa0": "ANA", "\N{EM SPACE}zoë li\n": "ZOË LI", " ": "", None: None},
    )
    check(text.clean_email, {" Ana@Example.TEST": "ana@example.test"})


def test_folding_ignores_case_and_accents_but_not_whitespace(check):
    decomposed = "E\N{COMBINING ACUTE ACCENT}"
    expected = {
        "ÑANDREVO": "nandrevo",
        decomposed: "e",
        "Straße": "strasse",
        "A\xa0b ": "a\xa0b ",
    }
    check(text.fold, {**expected, "İzmir": "izmir", "機材🎸": "機材🎸", None: None})


def test_name_tokens_are_sorted_and_keep_duplicates(check):
    check(
        text.name_tokens,
        {"Fam,  ana/Ana": ["ANA", "ANA", "FAM"], "o'li-x": ["O'LI-X"], " ,": []},
    )


def test_card_mask_reveals_last_four_digits_only_for_longer_numbers(check):
    expected = {
        "0000-1111 2222": "****-**** 2222",
        "12 34 5x": "*2 34 5x",
        "1234": "****",
        "": "",
    }
    check(text.mask_card_number, {**expected, None: None})


def test_parse_date_supports_four_formats(check):
    valid = [
        "2025-03-07",
        "3/7/2025",
        "03/07/2025 9:15pm",
        "MARCH 7, 2025",
        "\t07mar2025\xa0",
    ]
    invalid = [
        "2/30/2025",
        "3/7/25",
        "2025-3-7",
        "2025-03-07x",
        "0000-01-01",
        "Smarch 7, 2025",
        None,
    ]
    expected = dict.fromkeys([*valid, " 2025-03-07T23:59:00"], MARCH_7) | dict.fromkeys(
        invalid
    )
    check(parsing.parse_date, expected)


def test_parse_time_supports_12_and_24_hour_formats(check):
    expected = {"7:05": "07:05:00", " 19:05:30": "19:05:30", "7:05 pm": "19:05:00"}
    expected |= {"12:10AM": "00:10:00", "12:10 PM": "12:10:00"}
    invalid = [
        "noon",
        "24:00",
        "7:60",
        "0:10 am",
        "13:00 pm",
        "7:05  pm",
        "7:05:30 pm",
        "0705",
    ]
    check(parsing.parse_time, expected | dict.fromkeys(invalid))


def test_parse_money_is_exact_and_rounds_half_away_from_zero(check):
    amounts = {
        "$1,234.50": "1234.50",
        "1e3": "1000",
        " -$.005 ": "-0.01",
        "0e50": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "14%",
        "(5)",
        "$",
        "€5",
        "1 0",
        "99999999.995",
        "1e999999999",
        "Infinity",
        "1d",
    ]
    check(
        parsing.parse_money,
        {raw: Decimal(amount) for raw, amount in amounts.items()}
        | dict.fromkeys(invalid),
    )


def test_out_of_range_numbers_are_valid_numeric_text(check):
    check(parsing.money_text, {"$1e50": "1e50", "14%": None})
    check(parsing.int_text, {" +99999999999 ": "+99999999999", "2.0": None})


def test_parse_flag_is_true_only_for_true_literal(check):
    check(
        parsing.parse_flag,
        {"TRUE": True, " true": False, "yes": False, "1": False, None: False},
    )


def test_csv_parsing_is_strict(check):
    valid = {
        "007, a\\,": ["007", " a\\", ""],
        '"a,\r\n""b""","",c': ['a,\r\n"b"', "", "c"],
        "": [""],
    }
    invalid = ['"open', 'st"ray', '"a"b', ' "a"', "a\nb", "a\r", '"a"\n', None]
    check(delimited.csv_fields, valid | dict.fromkeys(invalid))
    check(delimited.header_names, {delimited.BYTE_ORDER_MARK + '"a",b': ["a", "b"]})


def test_long_csv_field_is_not_truncated(check):
    check(
        delimited.csv_fields,
        {'"' + 'ab""\n' * 100_000 + '",z': ['ab"\n' * 100_000, "z"]},
    )


def test_payload_must_be_a_single_json_object(check):
    valid = {
        ' {"a": "1", "b": null} ': {"a": "1", "b": None},
        '{"a":[1,2]}': {"a": "[1,2]"},
        "{}": {},
    }
    invalid = [
        '{"a":"1"',
        '{"a":"1"}x',
        "{},{}",
        "{'a':'1'}",
        '{"a":"1",}',
        "[{}]",
        "null",
        "",
        None,
    ]
    check(payloads.payload_values, valid | dict.fromkeys(invalid))


def test_json_numbers_preserve_original_text(check):
    payload = '{"a": 12345678.50, "b":"at 1:2\\":3", "c":-1e3, "d":true}'
    expected = {"a": "12345678.50", "b": 'at 1:2":3', "c": "-1e3", "d": "true"}
    check(
        payloads.payload_values, {payload: expected, '{"a":01}': None, '{"a":1.}': None}
    )


def test_id_lists_accept_only_integers_and_nulls(check):
    invalid = ["[1,]", "[01]", "[1.0]", '["1"]', "[[1]]", "[99999999999999999999]", "1"]
    check(
        payloads.id_list, {"[ ]": [], "[-1, null]": [-1, None]} | dict.fromkeys(invalid)
    )
    check(
        payloads.is_json,
        {
            '"x"': True,
            "null": True,
            "": False,
            "[1,]": False,
            "NaN": False,
            "1 2": False,
        },
    )


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            USERS["primary_phone"],
            {"🎸" * 20: None, "1" * 20 + " ": "length", None: None},
        ),
        (USERS["user_role"], {"ADMIN": None, "admin ": "value_list", None: "required"}),
        (
            TRAVELERS["gender"],
            {"f": None, "Female": "value_list", "": "value_list", None: None},
        ),
        (USERS["is_active"], {"true": None, "True": "type"}),
        (
            INVOICES["total_amount"],
            {"99999999.994": None, "99999999.995": "range", "1e3": "type"},
        ),
        (
            INVOICES["payment_terms"],
            {"-2147483648": None, "2147483648": "range", "1\n": "type"},
        ),
        (INVOICES["due_date"], {"2024-02-29": None, "2025-02-29": "type", "": "type"}),
        (CLIENTS["cc_payment_fee"], {"999.99": None, "1000": "range"}),
        (CHAUFFEUR_BOOKINGS["pickup_time"], {"23:59:59": None, "24:00:00": "type"}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_column_rules(check, field, expected):
    check(lambda column: rules.rule_violation(column, field, is_payload=True), expected)


def test_full_names_preserve_extra_spaces(spark):
    people_df = create_literal_df(
        spark,
        [("Ana", middle, "Fam") for middle in ("Lee", None, "")],
        "first_name string, middle_name string, last_name string",
    )
    assert people_df.select(
        derived.user_full_name(), derived.traveler_full_name()
    ).collect() == [
        ("Ana Lee Fam", "FAM/ANA LEE"),
        ("Ana  Fam", "FAM/ANA"),
        ("Ana  Fam", "FAM/ANA "),
    ]
