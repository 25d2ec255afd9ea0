"""Lookup joins that add at most one match to each row, and the name indexes they use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, max_by, when

from tourledger.functions.derived import traveler_full_name, user_display_name
from tourledger.functions.text import clean_email, name_tokens
from tourledger.operators.frames import hint_sort_merge_join
from tourledger.sources.store import Tables


def lookup_join(
    df: DataFrame, index: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to an index that has one row per key, using null-safe equality.

    Use this when the index is an aggregate or the result is grouped by the same key again. Spark
    splits a skewed join only if both sides come directly from the join's own shuffle. A plain join
    would reuse the aggregate's partitioning and send all rows of a hot key to one task. A
    null-safe join hashes different expressions, so it gets its own shuffle and can be split.
    """
    aliases = {name: f"_key_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(index.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``other``, using null-safe equality.

    Spark cannot split skewed partitions on the right side of a semi join, so that side's keys are
    deduplicated first.
    """
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``other``; the complement of ``semi_join``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti")


def filter_to_key_range(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter to the column's min/max range in ``other``, using literals to allow file skipping."""
    lower, upper = other.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    data_type = df.schema[column].dataType
    return df.filter(
        col(column).between(*(lit(bound).cast(data_type) for bound in (lower, upper)))
    )


def get_client_names(tables: Tables) -> DataFrame:
    """Return ``client_id`` and ``client_name`` for every client."""
    return tables["client_accounts"].selectExpr("cid AS client_id", "client_name")


def get_traveler_names(tables: Tables, *extra_cols: Column | str) -> DataFrame:
    """Return ``traveler_id``, ``traveler_name`` and any extra columns for every traveler."""
    name = traveler_full_name().alias("traveler_name")
    return tables["travelers"].select("traveler_id", name, *extra_cols)


def with_client_and_traveler_names(
    df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add ``client_name`` and ``traveler_name``; an inner join drops rows missing either match."""
    with_client_name = df.join(get_client_names(tables), "client_id", how)
    return with_client_name.join(get_traveler_names(tables), "traveler_id", how)


def with_user_name(
    df: DataFrame, tables: Tables, user_id_col: str, output_col: str, *extra_cols: str
) -> DataFrame:
    """Add the display name of the user in ``user_id_col`` as ``output_col``, plus extra columns."""
    users = tables["app_users"].select(
        col("user_id").alias(user_id_col),
        user_display_name().alias(output_col),
        *extra_cols,
    )
    return df.join(users, user_id_col, "left")


def build_name_index(
    df: DataFrame, name_cols: Sequence[str], key: str, *extra_cols: str
) -> DataFrame:
    """Return each name's highest ``key``, that row's extra columns and a ``candidates`` count."""
    return df.groupBy(*name_cols).agg(
        F.max(key).alias(key),
        *(max_by(column, key).alias(column) for column in extra_cols),
        count("*").alias("candidates"),
    )


def client_index(tables: Tables) -> DataFrame:
    """Build an index from ``name`` to ``client_id``."""
    index = build_name_index(get_client_names(tables), ["client_name"], "client_id")
    return index.selectExpr("client_name AS name", "client_id")


def traveler_index(tables: Tables) -> DataFrame:
    """Build an index from full ``name`` to ``traveler_id`` and ``traveler_client_id``."""
    travelers = get_traveler_names(tables, "client_id")
    return build_name_index(
        travelers, ["traveler_name"], "traveler_id", "client_id"
    ).selectExpr(
        "traveler_name AS name", "traveler_id", "client_id AS traveler_client_id"
    )


def resolve_name(df: DataFrame, index: DataFrame, name_col: str) -> DataFrame:
    """Add the client or traveler index columns by exact match on ``name_col``, or null if none."""
    return lookup_join(df, index.withColumnRenamed("name", name_col), [name_col])


def resolve_client(df: DataFrame, tables: Tables, name_col: str) -> DataFrame:
    """Add ``client_id`` by exact match on ``name_col``, or null if there is no match."""
    return resolve_name(df, client_index(tables), name_col)


def resolve_traveler(df: DataFrame, tables: Tables, name_col: str) -> DataFrame:
    """Add ``traveler_id`` and ``traveler_client_id`` by exact match on the full name."""
    return resolve_name(df, traveler_index(tables), name_col)


def resolve_user(df: DataFrame, tables: Tables, email_col: str) -> DataFrame:
    """Normalize ``email_col`` and add its user's ``user_id``, ``user_role`` and ``is_active``."""
    users = tables["app_users"].withColumn(email_col, clean_email("email"))
    index = build_name_index(
        users, [email_col], "user_id", "user_role", "is_active"
    ).drop("candidates")
    return lookup_join(
        df.withColumn(email_col, clean_email(email_col)), index, [email_col]
    )


def match_traveler_name(df: DataFrame, tables: Tables, name_col: str) -> DataFrame:
    """Match free-text names to travelers with the same ``client_id`` and name tokens.

    Adds ``candidates``, ``match_status`` (matched, ambiguous or unmatched) and ``traveler_id``,
    which is null unless there is exactly one candidate.
    """

    def normalize(column: str) -> Column:
        return array_join(name_tokens(column), " ")

    travelers = get_traveler_names(tables, "client_id").withColumn(
        "_words", normalize("traveler_name")
    )
    index = hint_sort_merge_join(
        build_name_index(travelers, ["client_id", "_words"], "traveler_id")
    )
    joined = lookup_join(
        df.withColumn("_words", normalize(name_col)), index, ["client_id", "_words"]
    )
    num_candidates = coalesce(when(col("_words") != "", col("candidates")), lit(0))
    status = when(num_candidates == 1, "matched").when(num_candidates > 1, "ambiguous")
    return joined.withColumns(
        {
            "candidates": num_candidates,
            "match_status": status.otherwise("unmatched"),
            "traveler_id": when(num_candidates == 1, col("traveler_id")),
        }
    ).drop("_words")
