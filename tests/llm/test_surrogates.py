"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    make_documents,
)
from tests.support import records, rows
from tourledger.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    build_name_kind_map,
)
from tourledger.llm.lookalikes import luhn_remainder, propose, format_surrogate
from tourledger.llm.surrogates import assign_surrogates, replace_personal_data
from tourledger.operators.frames import create_literal_df

KEY = b"made up for the test"


def generate_surrogates(text, key=KEY):
    return [
        format_surrogate(text[start:end], kind, propose(key, 0, kind, value))
        for start, end, kind, value in find_mentions(text)
    ]


@pytest.mark.parametrize(
    ("text", "kind", "shape"),
    [
        (
            "to Jo.Ex7@mail.example.org.",
            "email",
            r"[A-Z][a-z]\.[A-Z][a-z]\d@[a-z]{4}\.\w{7}\.org",
        ),
        ("почта@пример.рф", "email", r"[а-я]{5}@[а-я]{6}\.рф"),
        ("call +1 (202) 555-0147!!", "phone", r"\(\d{3}\) \d{3}-\d{4}"),
        ("+44 20 7946 0958", "phone", r"\d\d \d{4} \d{4}"),
        ("٢٠٢-٥٥٥-٠١٤٧", "phone", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("from 203.0.113.42.", "ipv4", r"[12]\d\d\.\d\.[12]\d\d\.\d\d"),
        ("at 2001:db8::8a2e:7334", "ipv6", r"\w{4}:\w{3}::\w{4}:\w{4}"),
        ("4111-1111-1111-1111", "card", r"4\d{3}(-\d{4}){3}"),
        ("id 900-12-3456", "national_id", r"\d{3}-\d\d-\d{4}"),
        ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    ],
)
def test_surrogate_preserves_format_and_script(text, kind, shape):
    assert [mention.kind for mention in find_mentions(text)] == [kind]
    [surrogate] = generate_surrogates(text)
    assert re.fullmatch(shape, surrogate) and surrogate not in text
    assert generate_surrogates(text, b"another key") != [surrogate]


def test_check_digits_stay_valid():
    card, iban = generate_surrogates("4111111111111111 or GB82WEST12345698765432")
    assert (luhn_remainder(card), iban_remainder(iban)) == (0, 1)


def test_name_surrogates_preserve_gender_script_and_shared_surnames():
    mary, mary_surname, john, john_surname, ivan, petrov, olga, petrova = (
        generate_surrogates("Mary Quill met JOHN QUILL. Иван Петров и Ольга Петрова")
    )
    assert mary.lower() in GIVEN_NAMES["female_name", "LATIN"] and mary != "Mary"
    assert john.isupper() and john.lower() in GIVEN_NAMES["male_name", "LATIN"]
    assert ivan.lower() in GIVEN_NAMES["male_name", "CYRILLIC"]
    assert olga.lower() in GIVEN_NAMES["female_name", "CYRILLIC"]
    assert (john_surname, petrova) == (mary_surname.upper(), f"{petrov}а")


def test_ignores_non_pii_numbers_and_capitalized_words():
    assert not find_mentions(
        "General Public License 2.0, 1.2.3.4.5, 2025-03-07 at 12:30:45, +3 @x"
    )


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    texts = [
        "Mrs. Philippa Quill, (202) 555-0147, p@example.org. Quill agreed.",
        "Dr. Quill, 202.555.0147, P@EXAMPLE.ORG",
    ]
    actual = rows(
        replace_personal_data(make_documents(spark, texts), KEY),
        "doc_id",
        "text",
        "surrogates",
    )
    first_surrogates, second_surrogates = (
        [text[s["start"] : s["end"]] for s in spans] for _, text, spans in actual
    )
    given_name, surname, phone, email, repeated_surname = first_surrogates
    assert (
        actual[0][1]
        == f"Mrs. {given_name} {surname}, {phone}, {email}. {surname} agreed."
    )
    assert second_surrogates == [
        repeated_surname,
        ".".join(re.findall(r"\d+", phone)),
        email.upper(),
    ]
    assert not any(surrogate in texts[0] for surrogate in first_surrogates)


def test_retries_collisions_until_surrogates_are_unique_and_disjoint_from_originals(
    spark,
):
    dense_ips = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    entities_df = create_literal_df(
        spark, [("ipv4", ip) for ip in dense_ips], "kind string, value string"
    )
    assert len({propose(KEY, 0, "ipv4", ip) for ip in dense_ips}) < len(dense_ips)
    mapping = dict(rows(assign_surrogates(entities_df, KEY), "value", "surrogate"))
    assert sorted(mapping) == dense_ips
    assert len({*mapping, *mapping.values()}) == 2 * len(dense_ips)


def test_edge_case_rows_and_empty_table(spark):
    long_text = prose(9, 60_000)
    pii_rows = [(None, f"{long_text} 203.0.113.42", None, "planted", None)] * 2
    actual = records(
        replace_personal_data(
            make_edge_case_documents(spark, make_edge_case_rows() + pii_rows)
        )
    )
    assert_extra_columns_unchanged(actual)
    unchanged_texts = [str(row["text"]) for row in actual if not row["surrogates"]]
    assert sorted(unchanged_texts) == sorted(
        str(row[1]) for row in make_edge_case_rows()
    )
    first, second = (row["text"] for row in actual if row["surrogates"])
    assert (
        first == second
        and first.startswith(long_text)
        and not first.endswith("203.0.113.42")
    )
    assert not records(replace_personal_data(make_edge_case_documents(spark, [])))


def test_custom_given_names_are_detected_without_a_title(spark):
    text = "Philippa Quill met Tadeusz and Robin. Quill left."
    name_kinds = build_name_kind_map(
        female=["Philippa", "Robin"], male=["TADEUSZ", "robin"]
    )
    assert not find_mentions(text)
    replaced_df = replace_personal_data(make_documents(spark, [text]), KEY, name_kinds)
    [(replaced_text, spans)] = rows(replaced_df, "text", "surrogates")
    expected_kinds = ["female_name", "surname", "male_name", "given_name", "surname"]
    assert [span["kind"] for span in spans] == expected_kinds
    first, surname, second, third, _ = (
        replaced_text[span["start"] : span["end"]] for span in spans
    )
    assert (
        replaced_text == f"{first} {surname} met {second} and {third}. {surname} left."
    )
    assert set(first.lower().split("-")) <= set(GIVEN_NAMES["female_name", "LATIN"])
    assert set(second.lower().split("-")) <= set(GIVEN_NAMES["male_name", "LATIN"])
    assert not re.search("Philippa|Quill|Tadeusz|Robin", replaced_text)
