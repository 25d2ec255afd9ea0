"""Financial reports. Sums are exact, and currencies are never mixed or converted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnull,
    lit,
    when,
    year,
)

from tourledger.clock import TODAY
from tourledger.functions.derived import balance_due, currency, sum_or_zero
from tourledger.operators.bookings import BOOKING_KEY, get_bookings, get_active_bookings
from tourledger.operators.lookups import lookup_join, with_user_name
from tourledger.operators.sequences import over_groups, long_row_number, running_sum
from tourledger.plans.reports.clients import is_rate_card_effective
from tourledger.sources.store import Source, Tables, open_tables

# Rate card fee column for each booking type. Air bookings use their own ticket_fee instead.
_FEE_COLUMNS = {
    "Hotel": "hotel_bookings",
    "Chauffeur": "chauffer_booking",
    "Rental Car": "car_rental_booking",
}


def commission_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Sum commission on air, group hotel and rental car bookings by agent, type and currency."""
    tables = open_tables(spark, source)
    group_keys = ("agent_id", "booking_type", "currency")
    commissions = (
        get_bookings(
            tables,
            *group_keys,
            "commission",
            types=["Air", "Group Hotel", "Rental Car"],
        )
        .filter("commission IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("bookings"),
            sum_or_zero("commission").alias("commission_total"),
        )
    )
    enriched = with_user_name(commissions, tables, "agent_id", "agent_name")
    return enriched.select(*group_keys, "agent_name", "bookings", "commission_total")


def open_invoices(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return each client's open and overdue balances per currency.

    An open invoice is overdue based on its due date, regardless of status. Invoices with a null
    paid amount have an unknown balance, so they are counted but excluded from the sums.
    """
    is_overdue = col("due_date") < lit(today)
    return (
        open_tables(spark, source)["invoices"]
        .filter("status IN ('Sent', 'Overdue')")
        .groupBy("client_id", currency().alias("currency"))
        .agg(
            count("*").alias("open_count"),
            count_if(is_overdue).alias("overdue_count"),
            count_if(balance_due().isNull()).alias("unknown_balance_count"),
            sum_or_zero(balance_due(), "decimal(21,2)").alias("open_balance"),
            sum_or_zero(when(is_overdue, balance_due()), "decimal(21,2)").alias(
                "overdue_balance"
            ),
            F.min(when(is_overdue, col("due_date"))).alias("oldest_due_date"),
        )
    )


def invoice_links(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each booking as invoiced, uninvoiced or missing_invoice.

    No foreign key enforces this reference. Greeter bookings are excluded because they reference
    their invoice in free text.
    """
    tables = open_tables(spark, source)
    bookings = get_bookings(tables, "client_id", "invoice_id").filter(
        "booking_type != 'Greeter'"
    )
    invoices = tables["invoices"].selectExpr(
        "invoice_id", "invoice_number", "status AS invoice_status"
    )
    # Uninvoiced bookings all have a null join key, so they bypass the join to avoid skew.
    joined = bookings.filter("invoice_id IS NOT NULL").join(
        invoices, "invoice_id", "left"
    )
    status = (
        when(isnull("invoice_id"), "uninvoiced")
        .when(isnull("invoice_number"), "missing_invoice")
        .otherwise("invoiced")
    )
    return joined.unionByName(
        bookings.filter("invoice_id IS NULL"), allowMissingColumns=True
    ).select(
        *BOOKING_KEY,
        "client_id",
        "invoice_id",
        status.alias("link_status"),
        "invoice_number",
        "invoice_status",
    )


def unbilled_service_fees(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Sum unbilled service fees for past bookings, per client and booking type.

    A booking is unpriced if it has no fee, or its client's rate card was not effective on the
    service date.
    """
    unbilled = get_unbilled_bookings(open_tables(spark, source), today)
    fee = col("fee")
    return unbilled.groupBy("client_id", "booking_type").agg(
        count("*").alias("bookings"),
        count_if(fee.isNull()).alias("unpriced_bookings"),
        sum_or_zero(fee).alias("fee_total"),
        F.min("service_date").alias("oldest_service_date"),
    )


def get_unbilled_bookings(tables: Tables, today: date) -> DataFrame:
    """Return past, active bookings without an invoice, each with its service ``fee``, if any."""
    columns = ("client_id", "service_date", "invoice_id", "ticket_fee")
    unbilled = get_active_bookings(
        tables, *columns, types=["Air", *_FEE_COLUMNS]
    ).filter(isnull("invoice_id") & (col("service_date") < lit(today)))
    rate_cards = tables["client_accounts"].selectExpr(
        "cid AS client_id",
        "rates_as_of_date",
        "rates_expiration_date",
        *_FEE_COLUMNS.values(),
    )
    booking_type = col("booking_type")
    rate_card_fee = coalesce(
        *(
            when(booking_type == name, col(column))
            for name, column in _FEE_COLUMNS.items()
        )
    )
    has_effective_rates = is_rate_card_effective(col("service_date"))
    fee = when(booking_type == "Air", col("ticket_fee")).when(
        has_effective_rates, rate_card_fee
    )
    return lookup_join(unbilled, rate_cards, ["client_id"]).withColumn("fee", fee)


def client_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's invoices and payments by date, with a running balance per currency.

    Invoices sort before payments on the same date. A null payment date falls back to the invoice
    date.
    """
    unpivot_sql = """stack(2,
        'invoice', invoice_date, total_amount,
        'payment', coalesce(payment_date, invoice_date), -nullif(paid_amount, 0)
    ) AS (line_kind, line_date, amount)"""
    statement_lines = (
        open_tables(spark, source)["invoices"]
        .filter("status IN ('Sent', 'Paid', 'Overdue')")
        .select(
            "client_id", currency().alias("currency"), "invoice_id", expr(unpivot_sql)
        )
        .filter("amount IS NOT NULL")
    )
    partition_keys = ["client_id", "currency"]
    sort_keys = ["line_date", "line_kind", "invoice_id"]
    with_balance = over_groups(
        statement_lines,
        partition_keys,
        sort_keys,
        line_number=long_row_number(),
        balance=running_sum(col("amount")),
    )
    return with_balance.selectExpr(
        *partition_keys,
        "line_number",
        *sort_keys,
        "amount",
        "CAST(balance AS decimal(20,2)) AS running_balance",
    )


def client_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum spend on active bookings by currency, client, year and booking type, with subtotals.

    ``total_level`` is the number of grouping columns rolled up in a row, counted from the right.
    """
    group_keys = ["currency", "client_id", "service_year", "booking_type"]
    columns = ("currency", "client_id", "service_date", "amount")
    base_aggregates = (
        get_active_bookings(open_tables(spark, source), *columns)
        .withColumn("service_year", year("service_date"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            count("amount").alias("priced"),
            F.sum("amount").alias("amount"),
        )
    )
    grouping_sets = [
        group_keys[:num_keys] for num_keys in range(len(group_keys), 0, -1)
    ]
    totals = base_aggregates.groupingSets(grouping_sets, *group_keys).agg(
        bit_count(grouping_id()).alias("total_level"),
        F.sum("n").alias("bookings"),
        F.sum("priced").alias("priced_bookings"),
        sum_or_zero("amount").alias("spend"),
    )
    return totals.select(
        "total_level", *group_keys, "bookings", "priced_bookings", "spend"
    )
