"""Entity resolution between exported names and stored rows.

Loads match names exactly. These jobs report unmatched, ambiguous and incorrectly matched names,
and suggest the correct row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from tourledger.functions.text import clean_name, fold, string_array, strip
from tourledger.model.exports import NAME_HEADERS
from tourledger.operators.cells import get_parsed_records, map_columns
from tourledger.operators.frames import hint_sort_merge_join, union_all
from tourledger.operators.fuzzy import find_fuzzy_matches
from tourledger.operators.lookups import (
    get_client_names,
    lookup_join,
    match_traveler_name,
    anti_join,
    build_name_index,
    resolve_client,
    resolve_traveler,
    resolve_user,
    get_traveler_names,
)
from tourledger.sources.export_folder import export_records
from tourledger.sources.files import materialize
from tourledger.sources.store import (
    Location,
    Source,
    StoreSource,
    Tables,
    open_store,
    open_tables,
)

NAMES_TO_REVIEW = "doubtful_traveler_names"
_NAME_KEY = ["entity", "name_text"]


def _count_exported_names(records_df: DataFrame) -> DataFrame:
    """Count the occurrences (``cells``) of each distinct client and traveler name in the exports."""
    entity_by_header = {
        header: entity for entity, headers in NAME_HEADERS.items() for header in headers
    }
    exploded_names = inline(
        arrays_zip(string_array(entity_by_header.values()), "cells")
    ).alias(*_NAME_KEY)
    names_df = (
        get_parsed_records(records_df, list(entity_by_header))
        .select(exploded_names)
        .filter("name_text IS NOT NULL")
    )
    return names_df.groupBy(*_NAME_KEY).agg(count("*").alias("cells"))


def _get_stored_names(tables: Tables) -> DataFrame:
    """Return the ``id`` and name of every client and traveler."""
    names_by_entity = {
        "client": get_client_names(tables),
        "traveler": get_traveler_names(tables),
    }
    return union_all(
        df.toDF("id", "name_text").withColumn("entity", lit(entity))
        for entity, df in names_by_entity.items()
    )


def unresolved_names(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Find exported names that match either no stored row or multiple rows.

    ``resolved_id`` is the row that a load would choose. ``loose_candidates`` counts the rows that
    match when padding, case and accents are ignored, which distinguishes a formatting difference
    from an unknown name.
    """
    tables = open_tables(spark, source)
    stored_df = _get_stored_names(tables)
    normalized_name = fold(strip("name_text")).alias("loose_name")
    normalized_counts_df = stored_df.groupBy("entity", normalized_name).agg(
        count("*").alias("loose_candidates")
    )
    return (
        _count_exported_names(export_records(spark, tables, exports))
        .join(build_name_index(stored_df, _NAME_KEY, "id"), _NAME_KEY, "left")
        .filter("candidates IS DISTINCT FROM 1")
        .select("*", normalized_name)
        .join(normalized_counts_df, ["entity", "loose_name"], "left")
        .selectExpr(
            *_NAME_KEY, "cells", "candidates", "id AS resolved_id", "loose_candidates"
        )
        .fillna(0, ["candidates", "loose_candidates"])
    )


def suggest_name_corrections(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Suggest the closest stored name within edit distance 2 for each unmatched exported name.

    Names are compared trimmed and upper-cased, and no stored name within that distance is missed.
    ``ties`` counts the stored rows at the minimum distance; the highest id among them is suggested.
    """
    tables = open_tables(spark, source)
    stored_df = _get_stored_names(tables)
    normalized_name = clean_name("name_text").alias("text")
    exported_df = _count_exported_names(export_records(spark, tables, exports))
    unmatched_df = anti_join(exported_df, hint_sort_merge_join(stored_df), _NAME_KEY)
    query_df = materialize(unmatched_df.select(*_NAME_KEY, normalized_name))
    index_df = materialize(
        build_name_index(
            stored_df.select("*", normalized_name),
            ["entity", "text"],
            "id",
            "name_text",
        )
    )

    pairs_df = find_fuzzy_matches(
        query_df.select("entity", "text").distinct(), index_df.select("entity", "text")
    )
    per_distance_df = (
        pairs_df.join(
            hint_sort_merge_join(index_df.withColumnRenamed("text", "stored")),
            ["entity", "stored"],
        )
        .groupBy("entity", "typed", "distance")
        .agg(
            F.max("id").alias("suggested_id"),
            max_by("name_text", "id").alias("suggested_name"),
            F.sum("candidates").alias("ties"),
        )
    )
    nearest = min_by(
        struct("suggested_id", "suggested_name", "distance", "ties"), "distance"
    )
    best_match_df = per_distance_df.groupBy("entity", col("typed").alias("text")).agg(
        nearest.alias("nearest")
    )
    return query_df.join(
        hint_sort_merge_join(best_match_df), ["entity", "text"]
    ).select(*_NAME_KEY, "nearest.*")


def match_free_text_names(records_df: DataFrame, tables: Tables) -> DataFrame:
    """Match the free-text name on each ``other`` booking against its client's travelers."""
    headers = {"name_text": "NAME", "client": "Clients"}
    names_df = map_columns(
        records_df.filter("export_kind = 'other'"), headers, "source_id"
    )
    with_client_df = resolve_client(
        hint_sort_merge_join(names_df.filter("name_text IS NOT NULL")), tables, "client"
    )
    return match_traveler_name(with_client_df, tables, "name_text").select(
        "source_id",
        "name_text",
        "client_id",
        "candidates",
        "match_status",
        "traveler_id",
    )


def match_free_text_travelers(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
) -> DataFrame:
    """Match the free-text name on each ``other`` booking to a traveler of the same client.

    A traveler matches if their full name has the same words, ignoring order and case. Ambiguous
    and unmatched records are written to ``doubtful_traveler_names`` for manual review.
    """
    store = open_store(spark, source, output)
    records_df = export_records(spark, store, exports, ["other"])
    matches_df = materialize(match_free_text_names(records_df, store))
    store.replace(NAMES_TO_REVIEW, matches_df.filter("match_status != 'matched'"))
    return matches_df


def resolve_travelers_within_client(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Find bookings that a load would link to another client's traveler with the same name.

    ``own_traveler_id`` is the traveler with that name under the booking's own client, if any.
    """
    tables = open_tables(spark, source)
    kinds = ("air", "hotel_transient", "chauffeur", "rental_cars")
    records_df = export_records(spark, tables, exports, kinds).filter(
        col("export_kind").isin(*kinds)
    )
    headers = {"client": "Client", "traveler_name": "Traveler"}
    names_df = map_columns(records_df, headers, "source_id", "export_kind")
    resolved_df = resolve_traveler(
        resolve_client(names_df, tables, "client"), tables, "traveler_name"
    )
    mismatched_df = resolved_df.filter(
        "traveler_client_id != client_id"
    ).withColumnsRenamed(
        {"traveler_id": "lookup_traveler_id", "traveler_client_id": "lookup_client_id"}
    )
    join_keys = ["client_id", "traveler_name"]
    index_df = build_name_index(
        get_traveler_names(tables, "client_id"), join_keys, "traveler_id"
    )
    return lookup_join(mismatched_df, index_df, join_keys).selectExpr(
        "source_id",
        "export_kind",
        "client_id",
        "lookup_traveler_id",
        "lookup_client_id",
        "nvl(candidates, 0) AS own_candidates",
        "traveler_id AS own_traveler_id",
    )


def resolve_agents_by_email(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Resolve each record's Agent Email to a user, to backfill agent keys that loads leave null."""
    tables = open_tables(spark, source)
    records_df = export_records(spark, tables, exports)
    emails_df = map_columns(
        records_df, {"agent_email": "Agent Email"}, "source_id", "export_kind"
    )
    return resolve_user(
        emails_df.filter("agent_email IS NOT NULL"), tables, "agent_email"
    )
