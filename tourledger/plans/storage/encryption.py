"""Column-level encryption of stored payment card data."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline, lit

from tourledger.model.tables import CLIENTS
from tourledger.operators.protection import (
    decrypt_columns,
    encrypt_columns,
    secret_columns,
)
from tourledger.sources.files import new_temp_path
from tourledger.sources.store import Location, Source, Store, open_tables


def encrypt_card_columns(
    spark: SparkSession,
    source: Source,
    *,
    key: bytes | None = None,
    output: Location | None = None
) -> DataFrame:
    """Write the clients with card numbers and security codes encrypted, and verify the round trip.

    Each written value is decrypted and compared with the original; the result has one row per
    value. The key never appears in files or query plans. A dry run (no ``output``) may omit the
    key, in which case a random one is generated and discarded. Values already encrypted with the
    key are left unchanged, so the job is safe to rerun in place.
    """
    if key is None and output is not None:
        raise ValueError("give the key, or the written cards could never be read again")
    key = secrets.token_bytes(32) if key is None else key
    clients = open_tables(spark, source)[CLIENTS.name]
    target_store = Store(spark, output or new_temp_path(spark, "output"))
    written_df = target_store.replace(
        CLIENTS.name, encrypt_columns(clients, CLIENTS, key)
    )

    columns = secret_columns(CLIENTS)
    plaintext_df = decrypt_columns(clients, CLIENTS, key, keep_plain=True)
    original_df = plaintext_df.select("cid", array(*columns).alias("original"))
    encrypted_df = written_df.select(
        "cid", *columns, array(*columns).alias("ciphertext")
    )
    decrypted_df = decrypt_columns(encrypted_df, CLIENTS, key).select(
        "cid",
        lit(columns).alias("column_name"),
        "ciphertext",
        array(*columns).alias("plain"),
    )
    return (
        decrypted_df.join(original_df, "cid")
        .select(
            "cid", inline(arrays_zip("column_name", "ciphertext", "plain", "original"))
        )
        .filter("original IS NOT NULL")
        .selectExpr(
            "cid",
            "column_name",
            "ciphertext",
            "length(plain) AS decrypted_length",
            "plain <=> original AS round_trip_ok",
        )
    )
