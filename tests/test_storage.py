"""Tests for copying, clustering and encrypting tables. All keys, cards and passwords are fake."""

import base64
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import day, get_physical_plan, records, rows, values
from tourledger import Store
from tourledger.model.tables import CLIENTS, STORE_TABLES, VENDOR_WEBSITES
from tourledger.operators.protection import decrypt_columns, encrypt_columns
from tourledger.plans.storage.clustering import (
    CLUSTERED_BOOKINGS,
    search_clustered_bookings,
    write_clustered_bookings,
)
from tourledger.plans.storage.copies import copy_store
from tourledger.plans.storage.encryption import encrypt_card_columns

KEY = b"made-up-test-key"
CARDS = [
    {
        "credit_card_1_number": "0000 1111",
        "credit_card_2_number": "0000 1111",
        "w9": "kept",
    },
    {"credit_card_1_number": "🎸" * 200, "credit_card_3_security_code": ""},
]


def test_restarted_copy_contains_each_row_exactly_once(
    spark, store_of, output, fail_once
):
    users = [{"middle_name": "NULL", "clients_access_to": []}, {"middle_name": ""}, {}]
    source = Store(
        spark, store_of(app_users=users, invoices=[{}], vendor_websites=[{}])
    )
    fail_once("invoices")
    with pytest.raises(OSError):
        copy_store(spark, source, output=output)
    profile = rows(copy_store(spark, source, output=output))
    assert ("app_users", "middle_name", 3, 1, 1, 3) in profile
    assert ("travelers", "notes", 0, 0, None, None) in profile
    for table in (*STORE_TABLES, VENDOR_WEBSITES):
        assert records(Store(spark, output)[table.name]) == records(source[table.name])


def test_clustered_bookings_are_sorted_within_months_and_search_prunes_partitions(
    spark, store_of, output
):
    flights = [
        {"client_id": n % 7, "departure_date": day(-n % 45), "remarks": "kept"}
        for n in range(90)
    ]
    source = store_of(
        air_bookings=flights, service_bookings=[{"booking_type": "Other"}]
    )
    assert rows(write_clustered_bookings(spark, source, output=output)) == [
        ("Air", "2025-06", 60, 7, day(), day(29)),
        ("Air", "2025-07", 30, 7, day(30), day(44)),
        ("Other", "none", 1, 1, None, None),
    ]
    for path in Path(output).rglob("*.parquet"):
        sort_keys = [
            (row["client_id"], row["service_date"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    bookings_df = search_clustered_bookings(
        spark, output, start=day(31), end=date(2025, 7, 2), client_id=0
    )
    assert rows(bookings_df, "booking_id", "remarks") == [(15, "kept")]
    assert (
        ">= 2025-07"
        in get_physical_plan(bookings_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_reclustering_removes_stale_month_partitions(spark, store_of, output):
    for offset in (0, 30):
        source = store_of(air_bookings=[{"departure_date": day(offset)}])
        write_clustered_bookings(spark, source, output=output)
    assert values(Store(spark, output)[CLUSTERED_BOOKINGS], "service_month") == [
        "2025-07"
    ]


def test_encrypted_cards_decrypt_only_with_correct_key(spark, store_of, output):
    source = store_of(client_accounts=CARDS)
    report_df = encrypt_card_columns(spark, source, key=KEY, output=output)
    assert rows(report_df, "decrypted_length", "round_trip_ok") == [
        (n, True) for n in (0, 9, 9, 200)
    ]
    assert (
        len(
            {
                base64.b64decode(text, validate=True)
                for text in values(report_df, "ciphertext")
            }
        )
        == 4
    )

    encrypted_df = Store(spark, output)[CLIENTS.name]
    assert records(decrypt_columns(encrypted_df, CLIENTS, KEY)) == records(
        Store(spark, source)[CLIENTS.name]
    )
    assert values(
        decrypt_columns(encrypted_df, CLIENTS, KEY[::-1]), "credit_card_1_number"
    ) == [None, None]
    swapped_ids_df = encrypted_df.withColumn("cid", 3 - encrypted_df["cid"])
    assert values(
        decrypt_columns(swapped_ids_df, CLIENTS, KEY), "credit_card_1_number"
    ) == [None, None]

    exposed_text = (
        str(records(encrypted_df)) + report_df._jdf.queryExecution().toString()
    )
    assert not any(
        secret in exposed_text
        for secret in ("0000 1111", KEY.decode(), KEY.hex().upper())
    )


def test_writing_encrypted_cards_requires_a_key(spark, store_of, output):
    with pytest.raises(ValueError, match="key"):
        encrypt_card_columns(spark, store_of(client_accounts=CARDS), output=output)


def test_vendor_password_encryption_round_trips(spark, store_of):
    vendors_df = Store(
        spark, store_of(vendor_websites=[{"login_password": "made up"}])
    )[VENDOR_WEBSITES.name]
    encrypted_df = encrypt_columns(vendors_df, VENDOR_WEBSITES, KEY)
    assert values(encrypted_df, "login_password") != ["made up"]
    assert values(
        decrypt_columns(encrypted_df, VENDOR_WEBSITES, KEY), "login_password"
    ) == ["made up"]
