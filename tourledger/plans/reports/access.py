"""Reports on row-level access control.

Active admins can access all records. Other active users can access the clients on their access
list, along with those clients' travelers and bookings. All other users have no access.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from tourledger.operators.bookings import get_bookings
from tourledger.operators.filters import filter_by_user_access
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import lookup_join
from tourledger.sources.store import Source, open_tables

_GRANTED_CLIENTS_SQL = "array_distinct(array_compact(clients_access_to))"


def visible_bookings(
    spark: SparkSession, source: Source, user_id: int | None
) -> DataFrame:
    """Return the bookings that the given user can access."""
    tables = open_tables(spark, source)
    bookings = get_bookings(tables, "client_id", "traveler_id", "service_date")
    visible = filter_by_user_access(bookings, tables["app_users"], user_id)
    return visible.select(lit(user_id).cast("bigint").alias("user_id"), "*")


def widest_agent_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``visible_bookings`` for the active agent with access to the most clients.

    Ties are broken by lowest user id.
    """
    agents = open_tables(spark, source)["app_users"].filter(
        "user_role = 'agent' AND is_active"
    )
    client_counts = agents.selectExpr(
        "user_id", f"greatest(size({_GRANTED_CLIENTS_SQL}), 0) AS clients"
    )
    top_agent = client_counts.orderBy(desc("clients"), "user_id").first()
    return visible_bookings(spark, source, top_agent and top_agent["user_id"])


def user_access_review(spark: SparkSession, source: Source) -> DataFrame:
    """Count the clients, travelers and bookings each user can access, for compliance review.

    ``stale_grants`` counts the ids on a user's access list that match no client. Rows are
    pre-aggregated per client to avoid joining users to individual records.
    """
    tables = open_tables(spark, source)
    dfs_by_metric = {
        "visible_clients": tables["client_accounts"].selectExpr("cid AS client_id"),
        "visible_travelers": tables["travelers"],
        "visible_bookings": get_bookings(tables, "client_id"),
    }
    tagged_records = union_all(
        df.selectExpr("client_id", f"true AS {name}")
        for name, df in dfs_by_metric.items()
    )
    # The rollup row with a null client_id holds the grand totals and joins to each user once.
    counts = tagged_records.rollup("client_id").agg(
        *(count(name).alias(name) for name in dfs_by_metric)
    )
    granted_client_id = expr(
        f"explode(array_append(coalesce({_GRANTED_CLIENTS_SQL}, array()), NULL))"
    )
    grants = lookup_join(
        tables["app_users"].withColumn("client_id", granted_client_id),
        counts,
        ["client_id"],
    )

    is_total = isnull("client_id")
    grant_applies = col("is_active") & (is_total == (col("user_role") == "admin"))
    is_stale = ~is_total & (coalesce("visible_clients", lit(0)) == 0)
    return grants.groupBy("user_id", "user_role", "is_active").agg(
        *(
            coalesce(F.sum(when(grant_applies, col(name))), lit(0)).alias(name)
            for name in dfs_by_metric
        ),
        count_if(is_stale).alias("stale_grants"),
    )
