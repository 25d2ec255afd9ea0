"""Tests for email template rendering. All templates and addresses are synthetic."""

from decimal import Decimal

from tests.support import day, make_traveler, rows
from tourledger.plans.reports import emails


def make_template(template_type, body, is_active=True, **columns):
    return {
        "template_type": template_type,
        "body": body,
        "is_active": is_active,
        **columns,
    }


def test_renders_latest_active_template_for_each_email_type(spark, store_of):
    source = store_of(
        email_templates=[
            make_template("Confirmation", "outdated"),
            make_template(
                "Confirmation",
                "{{{traveler_name}}} {{confirmation}} {{ page }}{{Page}}{{amount}} $1\\",
                subject="{{service_date}}",
            ),
            make_template("Confirmation", "switched off", is_active=False),
            make_template(
                "Reminder", "{{client_name}} {{page}}/{{pages}} {{due_date}}"
            ),
            make_template("Invoice", "{{balance_due}} {{currency}}"),
            make_template("Commission", "{{commission}}"),
        ],
        client_accounts=[{"client_name": "Owls", "primary_email": "owls@example.test"}],
        travelers=[
            make_traveler("Ana", "Fam", primary_email="ana@example.test"),
            make_traveler("Bo", "Li", primary_email=""),
        ],
        hotel_transient_bookings=[
            {"check_in_date": day(7), "confirmation_number": "{{client_name}}"},
            {"check_in_date": day(8), "traveler_id": 2},
            {"check_in_date": day(1), "status": "Cancelled"},
            {"check_in_date": day(-1)},
        ],
        service_bookings=[
            {
                "booking_type": "Group Hotel",
                "end_date": day(-1),
                "commission": Decimal(9),
            }
        ],
        invoices=[
            {"status": "Sent", "paid_amount": Decimal("0.25"), "due_date": day()},
            {"status": "Draft"},
            {"status": "Sent", "due_date": day(-1)},
        ],
    )
    messages_df = emails.render_email_templates(spark, source)
    actual = rows(
        messages_df,
        "template_id",
        "record_id",
        "recipient",
        "subject",
        "body",
        "missing_fields",
    )
    body_suffix = "{{ page }}{{Page}} $1\\"
    missing_fields = "Page,amount"
    assert actual == [
        (
            2,
            1,
            "ana@example.test",
            "2025-06-08",
            "{FAM/ANA} {{client_name}} " + body_suffix,
            missing_fields,
        ),
        (
            2,
            2,
            "owls@example.test",
            "2025-06-09",
            "{LI/BO}  " + body_suffix,
            f"{missing_fields},confirmation",
        ),
        (4, 3, "owls@example.test", None, "Owls 1/1 2025-05-31", ""),
        (5, 1, "owls@example.test", None, "0.75 USD", ""),
        (6, 1, None, None, "9.00", ""),
    ]


def test_paginates_long_rooming_list_without_dropping_guests(spark, store_of):
    subject = "{{page}}/{{pages}} of {{guest_count}}"
    source = store_of(
        email_templates=[make_template("Rooming List", "{{guests}}", subject=subject)],
        travelers=[make_traveler(name, "Li") for name in "abcde"],
        hotel_transient_bookings=[
            {"traveler_id": traveler_id} for traveler_id in range(1, 6)
        ],
    )
    messages_df = emails.render_email_templates(spark, source, guests_per_page=2)
    assert rows(messages_df, "record_id", "page", "pages", "subject", "body") == [
        (1, 1, 3, "1/3 of 5", "LI/A\nLI/B"),
        (1, 2, 3, "2/3 of 5", "LI/C\nLI/D"),
        (1, 3, 3, "3/3 of 5", "LI/E"),
    ]
