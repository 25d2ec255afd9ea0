"""Column-level encryption for fields that a table marks as secret.

Values are encrypted with AES-GCM using a fresh random nonce and stored as base64, so equal values
produce different ciphertexts. Associated data binds each value to its table, column and row, so it
cannot be decrypted elsewhere. Ciphertext is longer than the column's declared length, so validate
rows before encrypting them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    coalesce,
    col,
    concat,
    length,
    lit,
    replace,
    try_aes_decrypt,
    try_to_binary,
    when,
)

from tourledger.model.fields import Table
from tourledger.operators.frames import create_literal_df

# The base64-encoded length of a nonce plus an authentication tag.
_MIN_CIPHERTEXT_LENGTH = 40


def secret_columns(table: Table) -> list[str]:
    """Return the names of the columns that must not be stored in plaintext."""
    return [field.name for field in table.fields if field.secret]


def encrypt_columns(df: DataFrame, table: Table, key: bytes) -> DataFrame:
    """Encrypt the secret columns, skipping nulls and values already encrypted with this key."""
    key_expr = _key_subquery(df, key)

    def encrypt(name: str) -> Column:
        ciphertext = base64(
            aes_encrypt(name, key_expr, aad=_associated_data(table, name))
        )
        is_encrypted = _try_decrypt(table, name, key_expr).isNotNull()
        return when(is_encrypted, col(name)).otherwise(replace(ciphertext, lit("\r\n")))

    return df.withColumns({name: encrypt(name) for name in secret_columns(table)})


def decrypt_columns(
    df: DataFrame, table: Table, key: bytes, keep_plain: bool = False
) -> DataFrame:
    """Decrypt the secret columns. Undecryptable values become null unless ``keep_plain`` is set."""
    key_expr = _key_subquery(df, key)

    def decrypt(name: str) -> Column:
        return coalesce(
            _try_decrypt(table, name, key_expr), name if keep_plain else lit(None)
        )

    return df.withColumns({name: decrypt(name) for name in secret_columns(table)})


def _try_decrypt(table: Table, name: str, key: Column) -> Column:
    ciphertext = try_to_binary(name, lit("base64"))
    plaintext = try_aes_decrypt(
        ciphertext, key, aad=_associated_data(table, name)
    ).cast("string")
    return when(length(name) >= _MIN_CIPHERTEXT_LENGTH, plaintext)


def _key_subquery(df: DataFrame, key: bytes) -> Column:
    """Wrap the key in a scalar subquery. A literal would leak into query plans and event logs."""
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    return create_literal_df(df.sparkSession, [(key,)], "key binary").scalar()


def _associated_data(table: Table, name: str) -> Column:
    return concat(lit(f"{table.name}.{name}."), col(table.key).cast("string"))
