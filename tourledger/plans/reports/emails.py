"""Mail merge: render email templates for the stored records that trigger a message.

Every template may use ``{{client_name}}``, ``{{contact}}``, ``{{page}}`` and ``{{pages}}``. The
other placeholders depend on its type:

========================  ========================================================================
Confirmation, Commission  booking_type, service_date, end_date, amount, currency, commission,
                          confirmation, traveler_name
Rooming List              hotel_name, service_date, guests (this page), guest_count (all pages)
Invoice, Reminder         invoice_number, invoice_date, due_date, total_amount, balance_due,
                          currency
========================  ========================================================================
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_concat,
    nullif,
    sort_array,
    struct,
    when,
)

from tourledger.clock import TODAY
from tourledger.functions.derived import balance_due, currency
from tourledger.model.tables import EMAIL_TEMPLATES
from tourledger.operators.bookings import get_active_bookings
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import lookup_join, get_traveler_names
from tourledger.operators.sequences import over_groups, long_row_number
from tourledger.operators.templates import render_templates
from tourledger.sources.store import Source, Tables, open_tables

_BOOKING_TEMPLATE_COLUMNS = (
    "service_date",
    "end_date",
    "amount",
    "currency",
    "commission",
    "confirmation",
)


def render_email_templates(
    spark: SparkSession,
    source: Source,
    *,
    templates: DataFrame | None = None,
    today: date = TODAY,
    guests_per_page: int = 100,
) -> DataFrame:
    """Render emails from the latest active template of each type, without sending them.

    An upcoming booking triggers a confirmation, and a client's stays with the same hotel and
    check-in date trigger a rooming list. An open invoice triggers an invoice email, or a reminder
    once it is past due. A past booking with commission triggers an internal commission note to the
    agent. Other messages are addressed to the traveler, falling back to the client. ``templates``
    defaults to the stored templates.

    To bound message size, a rooming list with more than ``guests_per_page`` guests is paginated
    into several messages, numbered ``page`` of ``pages``. Every other message is page 1 of 1.
    """
    if guests_per_page < 1:
        raise ValueError("a page holds at least one guest")
    tables = open_tables(spark, source)
    templates = tables[EMAIL_TEMPLATES.name] if templates is None else templates
    messages = union_all(
        [
            _get_upcoming_bookings(tables, today),
            _get_rooming_lists(tables, today, guests_per_page),
            _get_open_invoices(tables, today),
            _get_commissions(tables, today),
        ]
    ).fillna({"page": 1, "pages": 1})
    clients = tables["client_accounts"].selectExpr(
        "cid AS client_id", "client_name", "primary_contact AS contact", "primary_email"
    )
    client_email = when(col("template_type") != "Commission", col("primary_email"))
    enriched = messages.join(clients, "client_id", "left").withColumns(
        {
            "recipient": coalesce(nullif("recipient", lit("")), client_email),
            "facts": map_concat(
                "facts", _template_context("client_name", "contact", "page", "pages")
            ),
        }
    )
    return render_templates(enriched, templates).select(
        "template_type",
        "record_type",
        "record_id",
        "page",
        "pages",
        "template_id",
        "recipient",
        array_join("cc_recipients", ", ").alias("cc_recipients"),
        "subject",
        "body",
        "missing_fields",
    )


def _template_context(*columns: str) -> Column:
    entries = ", ".join(f"'{name}', string({name})" for name in columns)
    return expr(f"map({entries})").alias("facts")


def _email_metadata_columns(
    template_type: Column | str, record_type: Column | str, record_id: str
) -> list[Column]:
    return [
        lit(template_type).alias("template_type"),
        lit(record_type).alias("record_type"),
        col(record_id).alias("record_id"),
        col("client_id"),
    ]


def _booking_template_context() -> Column:
    return _template_context(
        "booking_type", "traveler_name", *_BOOKING_TEMPLATE_COLUMNS
    )


def _get_upcoming_bookings(tables: Tables, today: date) -> DataFrame:
    travelers = get_traveler_names(tables, col("primary_email").alias("recipient"))
    metadata_columns = _email_metadata_columns(
        "Confirmation", col("booking_type"), "booking_id"
    )
    return (
        get_active_bookings(
            tables, "client_id", "traveler_id", *_BOOKING_TEMPLATE_COLUMNS
        )
        .filter(col("service_date") >= lit(today))
        .join(travelers, "traveler_id", "left")
        .select(*metadata_columns, "recipient", _booking_template_context())
    )


def _get_rooming_lists(tables: Tables, today: date, guests_per_page: int) -> DataFrame:
    """Return one row per rooming list page, using the list's lowest booking id as ``record_id``."""
    group_keys = ["client_id", "hotel_name", "service_date"]
    stays = get_active_bookings(tables, *group_keys, "traveler_id", types=["Hotel"])
    upcoming_stays = stays.filter(col("service_date") >= lit(today))
    rooming_lists = upcoming_stays.groupBy(*group_keys).agg(
        F.min("booking_id").alias("first_stay"),
        count("*").alias("guest_count"),
        ceil(count("*") / guests_per_page).alias("pages"),
    )
    sorted_guests = sort_array(collect_list(struct("booking_id", "traveler_name")))
    pages = (
        over_groups(upcoming_stays, group_keys, ["booking_id"], place=long_row_number())
        .join(get_traveler_names(tables), "traveler_id", "left")
        .groupBy(*group_keys, ceil(col("place") / guests_per_page).alias("page"))
        .agg(array_join(sorted_guests["traveler_name"], "\n", "").alias("guests"))
    )
    context = _template_context(*group_keys[1:], "guests", "guest_count")
    metadata_columns = _email_metadata_columns("Rooming List", "Hotel", "first_stay")
    return lookup_join(pages, rooming_lists, group_keys).select(
        *metadata_columns, "page", "pages", context
    )


def _get_open_invoices(tables: Tables, today: date) -> DataFrame:
    template_type = when(col("due_date") < lit(today), "Reminder").otherwise("Invoice")
    context_columns = (
        "invoice_number",
        "invoice_date",
        "due_date",
        "total_amount",
        "balance_due",
        "currency",
    )
    return (
        tables["invoices"]
        .filter("status IN ('Sent', 'Overdue')")
        .withColumns({"balance_due": balance_due(), "currency": currency()})
        .select(
            *_email_metadata_columns(template_type, "Invoice", "invoice_id"),
            _template_context(*context_columns),
        )
    )


def _get_commissions(tables: Tables, today: date) -> DataFrame:
    agents = tables["app_users"].selectExpr("user_id AS agent_id", "email AS recipient")
    metadata_columns = _email_metadata_columns(
        "Commission", col("booking_type"), "booking_id"
    )
    is_past = coalesce("end_date", "service_date") < lit(today)
    return (
        get_active_bookings(
            tables, "client_id", "traveler_id", "agent_id", *_BOOKING_TEMPLATE_COLUMNS
        )
        .filter(is_past & (col("commission") > 0))
        .join(get_traveler_names(tables), "traveler_id", "left")
        .join(agents, "agent_id", "left")
        .select(*metadata_columns, "recipient", _booking_template_context())
    )
