"""Registry of the jobs exposed by the CLI, indexed by area and by name."""

from tourledger.learning import name_matcher, prices, risks
from tourledger.plans.audit import activity, history
from tourledger.plans.exports import inspection, names
from tourledger.plans.migration import (
    files,
    links,
    loads,
    migrate,
    publish,
    reconcile,
    tickets,
)
from tourledger.plans.quality import duplicates, integrity
from tourledger.plans.reports import (
    access,
    clients,
    credits,
    emails,
    estimates,
    finance,
    operations,
    search,
    travelers,
)
from tourledger.plans.storage import clustering, copies, encryption
from tourledger.plans.writes import billing, checks, inserts, merges, whole_store
from tourledger.streaming import audit, invoices, stays

JOBS_BY_AREA = {
    "migration": (
        files.quarantine_export_records,
        files.export_quarantine,
        files.load_files_all_or_nothing,
        loads.load_users,
        loads.load_clients,
        loads.load_travelers,
        loads.load_air_bookings,
        loads.load_hotel_transient,
        loads.load_hotel_group,
        loads.load_other_bookings,
        loads.load_passenger_credits,
        loads.load_chauffeur_bookings,
        loads.load_rental_cars,
        migrate.migrate_all_exports,
        migrate.migrate_then_upcoming_bookings,
        links.write_back_resolved_links,
        publish.publish_to_sql_database,
        reconcile.reconcile_credits,
        tickets.upsert_air_exports,
    ),
    "exports": (
        inspection.export_folder_cells,
        inspection.route_export_folder,
        inspection.classify_air_exports,
        inspection.check_export_headers,
        inspection.profile_export_columns,
        inspection.export_parse_losses,
        inspection.repeated_export_records,
        names.unresolved_names,
        names.suggest_name_corrections,
        names.match_free_text_travelers,
        names.resolve_travelers_within_client,
        names.resolve_agents_by_email,
    ),
    "writes": (
        checks.check_required_columns,
        checks.check_value_lists,
        checks.check_types_and_bounds,
        checks.check_json_values,
        checks.check_unique_keys,
        checks.check_foreign_keys,
        inserts.conform_inserts_with_defaults,
        inserts.assign_keys,
        inserts.checked_append_invoices,
        merges.apply_invoice_updates,
        merges.merge_hotel_requests,
        merges.audit_snapshot_changes,
        whole_store.apply_write_requests,
        whole_store.purge_unblocked_rows,
        billing.draft_fee_invoices,
    ),
    "quality": (
        duplicates.find_duplicate_bookings,
        duplicates.overlapping_stays,
        duplicates.traveler_identity_clusters,
        integrity.check_stored_rows,
        integrity.check_restricted_deletes,
        integrity.check_booking_consistency,
        integrity.computed_columns,
    ),
    "storage": (
        clustering.write_clustered_bookings,
        clustering.search_clustered_bookings,
        copies.copy_store,
        encryption.encrypt_card_columns,
    ),
    "reports": (
        access.visible_bookings,
        access.widest_agent_bookings,
        access.user_access_review,
        clients.client_summary,
        clients.client_bookings,
        clients.busiest_client_bookings,
        clients.masked_payment_cards,
        clients.client_corporate_accounts,
        clients.client_teams,
        clients.client_fee_schedule,
        credits.credit_balances,
        credits.credits_for_upcoming_flights,
        credits.ticket_exchange_chains,
        emails.render_email_templates,
        estimates.approx_distinct_travelers,
        estimates.approx_fare_percentiles,
        finance.commission_summary,
        finance.open_invoices,
        finance.invoice_links,
        finance.unbilled_service_fees,
        finance.client_statements,
        finance.client_spend_rollup,
        operations.upcoming_bookings,
        operations.all_bookings,
        operations.agent_workload,
        operations.flight_segments,
        operations.booking_passengers,
        operations.pending_authorizations,
        search.find_by_reference,
        search.search_travelers,
        travelers.traveler_itineraries,
        travelers.loyalty_memberships,
        travelers.expiring_passports,
        travelers.flights_without_valid_passport,
    ),
    "audit": (
        activity.audit_activity_by_user,
        activity.audit_activity_by_record,
        history.status_history,
        history.stays_as_of,
        history.audit_gaps,
    ),
    "streaming": (
        audit.stream_audit_hourly,
        audit.stream_user_sessions,
        audit.stream_cancellation_notices,
        invoices.stream_invoice_updates,
        stays.stream_load_hotel_exports,
    ),
    "learning": (
        name_matcher.learn_name_matcher,
        prices.estimate_ticket_prices,
        risks.late_payment_risk,
        risks.stay_cancellation_risk,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
