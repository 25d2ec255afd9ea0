"""Tests for the data model against a separate schema specification of every stored column.

Notation: ``a(20)`` is a string of at most 20 characters, ``[..]`` lists the allowed values,
``->t`` is a foreign key to table ``t``, ``!`` marks a required column and ``=x`` sets the default.
Braces expand to one column per choice. The first column is the primary key.
"""

import re

import pytest

from tourledger.model.tables import SERVICE_TABLES, TABLES

EXPECTED_SCHEMAS = {
    "app_users": (
        "user_id;first_name(100)!;middle_name(100);last_name(100)!;email(255)!;"
        "password_hash(255)!;{primary,secondary}_phone(20);"
        "user_role[admin,agent,client,traveler]!=agent;clients_access_to array<bigint>;"
        "is_active boolean=true;last_login_at timestamp;{created,updated}_at timestamp=now;"
        "two_factor_enabled boolean=false;reset_token(255);"
    ),
    "client_accounts": (
        "cid;client_name(255)!;client_type[Band,Artist,Company,Management,Individual]=Band;"
        "status[Active,Inactive,Prospect,Former]=Active;client_enroll_date date;"
        "client_enrolled_by->app_users;company_{country,city,state}(100);company_street_address;"
        "company_zip_postal(20);tax_id_ein(50);w9(500);internal_notes;"
        "{primary,business_manager}_{contact,email}(255);{primary,business_manager}_phone(20);"
        "additional_email_{1..3}(255);{service,cca}_agreement(500);"
        "rates_{as_of,expiration}_date date;net_terms int=30;cc_payment_fee decimal(5,2);"
        "{created,updated}_at timestamp=now;"
        "credit_card_{1..3}_{nickname,country,city,state,id}(100);"
        "credit_card_{1..3}_type[Visa,MasterCard,Amex,Discover];"
        "credit_card_{1..3}_{number,name}(255);credit_card_{1..3}_{expiration,security_code}(10);"
        "credit_card_{1..3}_street_address;credit_card_{1..3}_zip_postal(20);"
        "credit_card_{1..3}_scan_{front,back}(500);air_canada_for_business(100);"
        "air_france_klm_bluebiz(100);alaska_airlines_easybiz(100);"
        "american_airlines_business_extra(100);ana_biz_all_nippon_airways(100);"
        "asiana_corporate_rewards(100);british_airways_on_business(100);"
        "cathay_pacific_business_plus(100);delta_skybonus(100);emirates_business_rewards(100);"
        "ethiopian_airlines_corporate_bonus_program(100);etihad_businessconnect(100);"
        "finnair_corporate_program(100);japan_airlines_jal_business_on_web(100);"
        "jetblue_business_via_bluebiz_air_france_klm(100);"
        "kenya_airways_corporate_loyalty_program(100);korean_air_kalbiz(100);"
        "lot_polish_airlines_corporate_program(100);lufthansa_partnerplusbenefit(100);"
        "qantas_business_rewards(100);qatar_airways_beyond_business(100);"
        "saudia_alfursan_business(100);sas_credits_scandinavian_airlines(100);"
        "singapore_airlines_highflyer(100);south_african_airways_voyager_for_corporates(100);"
        "southwest_business_swabiz(100);united_perksplus(100);"
        "{enterprise_national,sixt}_{contract,billing_number}(100);"
        "avis_budget_{awd,billing_number}(100);"
        "hertz_dollar_thrifty_{contract,contract_billing_number}(100);"
        "preferred_ground_{vendor_us,vendor_eu,asia,australia}(255);"
        "{alpha_priority,beat_the_street,empire_cls,star_transportation}_account(100);"
        "{lead_agent,assigned_agent,finance}_{1..2}->app_users;coordinator_{1..3}->app_users;"
        "air_{domestic,international}_{tf,change_tf,refund} money;"
        "{air_charters,air_miles_award_bookings,hotel_bookings,cca_charge,car_rental_booking,"
        "chauffer_booking,rail_ticket,after_hours_emergency_line} money;"
    ),
    "travelers": (
        "traveler_id;client_id->client_accounts!;first_name(100)!;middle_name(100);"
        "last_name(100)!;date_of_birth date;gender[M,F,Other];nationality(100);"
        "type_vip_management_crew[VIP,Management,Crew,Talent]=Crew;tour_role(100);"
        "{primary,alternate,emergency_contact}_email(255);"
        "{primary,alternate,emergency_contact}_phone(20);home_street_address;"
        "home_{city,state_region,country}(100);home_zip_postal_code(20);"
        "emergency_contact_name(255);emergency_contact_relationship(100);"
        "air_class_of_service[Economy,Premium Economy,Business,First]=Economy;"
        "hotel_room_type(100);{seat,meal}_preference(100);special_assistance_required;"
        "preferred_{airline,hotel,rail,car}(100);global_entry_tsa_pre_nexus(100);notes;"
        "documented_by->app_users;{last_updated,created_at} timestamp=now;"
        "passport_{1..2}_number(50);passport_{1..2}_country(100);"
        "passport_{1..2}_{issue,expiration}_date date;passport_{1..2}_scan(500);"
        "ff{1..9}_{airline,number}(50);hh{1..7}_{brand,number}(50);rail1_{brand,number}(50);"
        "car{1..5}_{brand,number}(50);"
    ),
    "air_bookings": (
        "air_id;departure_date date!;traveler_id->travelers!;"
        "segment{1..4}_{airline,flight_number,departure_city,arrival_city}(10);"
        "segment{1..4}_{departure,arrival}_time time;airline_confirmation(50);"
        "booked_via[Sabre,Online,Phone,Other]=Sabre;gds_pnr(20);ticket_number(50);"
        "class_of_service[Y,M,B,F]=Y;baggage_allowance(100);ticketing_date date;"
        "ticket_status[Issued,Voided,Refunded,Exchanged]=Issued;"
        "{ticket_price,ticket_fee,commission} money;service_order_id bigint;"
        "client_id->client_accounts!;{agent_id,booked_by,inputted_by}->app_users;"
        "invoice_id bigint;remarks;{created,updated}_at timestamp=now;"
    ),
    "hotel_transient_bookings": (
        "hotel_id;traveler_id->travelers!;hotel_name(255)!;"
        "{hotel_chain,room_type,loyalty_program}(100);check_{in,out}_date date!;"
        "{net,gross}_rate_per_night money;gross_total money;currency(10)=USD;"
        "confirmation_number(50);status[Confirmed,Cancelled,No-Show,Completed]=Confirmed;"
        "booking_source[Direct,GDS,Online,Phone]=Direct;gds_pnr(20);cca_needed boolean=false;"
        "cca_submitted_date date;cca_submitted_by->app_users;{cca_pdf,final_invoice}(500);"
        "client_id->client_accounts!;{agent_id,booked_by,inputted_by}->app_users;"
        "invoice_id bigint;remarks;{created,updated}_at timestamp=now;"
    ),
    "chauffeur_bookings": (
        "chauffeur_id;ride_date date!;primary_traveler_id->travelers!;"
        "additional_travelers array<bigint>;{vendor,chauffeur_company,passenger_contact}(255);"
        "movement_type[Airport Transfer,Rider Directed,Point to Point,Hourly]=Airport Transfer;"
        "vehicle_type[Sedan,SUV,Van,Sprinter,Bus,Limo]=Sedan;pickup_time time;"
        "{pickup,dropoff}_location;passenger_count int=1;luggage_count int=0;"
        "confirmation_number(50);passenger_contact_number(20);"
        "status[Confirmed,Cancelled,Completed,No-Show]=Confirmed;quoted_rate money;"
        "client_id->client_accounts!;{agent_id,booked_by,inputted_by}->app_users;"
        "invoice_id bigint;remarks;{created,updated}_at timestamp=now;"
    ),
    "service_bookings": (
        "booking_id;booking_type[Group Hotel,Rental Car,Greeter,Other]!;traveler_id->travelers;"
        "{start,end}_date date;confirmation_number(50);{commission,quoted_rate} money;"
        "{group,hotel}_name(255);hotel_chain(100);room_block_details;"
        "contracted_rate_{net,estimated_taxes,gross,total} money;currency(10)=USD;"
        "rate_type[Net,Commissionable,Contract]=Net;"
        "status[Contracted,Confirmed,Cancelled,Completed]=Contracted;"
        "rental_company[Enterprise,Hertz,Avis,Budget,National,Alamo,Thrifty,Dollar,Sixt];"
        "vehicle_type(100);{pickup,dropoff}_time time;{pickup,dropoff}_location(255);"
        "additional_travelers array<bigint>;"
        "greeter_type[Meet & Greet,Fast Track,Lounge Access,VIP Service,"
        "Customs Assistance]=Meet & Greet;airport_code(10);invoice_reference(100);"
        "service_type[Disney,Cruise,Tours,Entertainment,Transportation,Other]=Other;"
        "{rooming_list_link,cca_pdf,contract_pdf,hotel_roominglist_pdf,final_invoice}(500);"
        "hotel_{sales,coordinator}_contact_{name,email}(255);"
        "hotel_{sales,coordinator}_contact_phone(20);{commissionable,base,gross}_rate money;"
        "loyalty_program(100);flight_info(255);greeter_details;invoice_total money;"
        "{service_name,vendor,service_location}(255);description;client_id->client_accounts!;"
        "{agent_id,booked_by,inputted_by}->app_users;invoice_id bigint;remarks;"
        "{created,updated}_at timestamp=now;"
    ),
    "passenger_credits": (
        "credit_id;client_id->client_accounts!;traveler_id->travelers!;agent_id->app_users;"
        "airline(50)!;amount money!;currency(10)=USD;{expiration,used}_date date;"
        "mco_ticket_number(50);status[Active,Used,Expired,Cancelled]=Active;"
        "used_for_booking_id bigint;notes;{created,updated}_at timestamp=now;"
    ),
    "invoices": (
        "invoice_id;client_id->client_accounts!;agent_id->app_users;invoice_number(50)!;"
        "invoice_date date!;{due,payment}_date date;"
        "status[Draft,Sent,Paid,Overdue,Cancelled]=Draft;"
        "{subtotal,tax_amount,paid_amount} money=0.00;total_amount money!;currency(10)=USD;"
        "payment_terms int=30;payment_method[Credit Card,Check,Wire Transfer,ACH,Other];notes;"
        "pdf_file_path(500);{created,updated}_at timestamp=now;"
    ),
    "audit_log": (
        "log_id;table_name(100)!;record_id bigint!;change_kind[INSERT,UPDATE,DELETE]!;"
        "user_id->app_users;changed_fields array<string>;{old,new}_values;ip_address(45);"
        "user_agent;changed_at timestamp=now;"
    ),
}
COLUMN_PATTERN = r"(\w+)(?:\((\d+)\)|\[(.+)\]|->(\w+)| ([^!=]+))?(!?)(?:=(.+))?"
TYPES = {None: "string", "time": "string", "money": "decimal(10,2)"}


def expand_braces(spec):
    if not (match := re.search(r"\{(.+?)\}", spec)):
        return [spec]
    bounds = match[1].split("..")
    choices = (
        range(int(bounds[0]), int(bounds[1]) + 1) if bounds[1:] else match[1].split(",")
    )
    return [
        expanded
        for choice in choices
        for expanded in expand_braces(spec.replace(match[0], str(choice), 1))
    ]


@pytest.mark.parametrize("table", EXPECTED_SCHEMAS)
def test_table_matches_expected_schema(table):
    primary_key, *specs = EXPECTED_SCHEMAS[table].rstrip(";").split(";")
    expected = {primary_key: ("bigint", None, (), None, True, None)}
    for column_spec in (expanded for spec in specs for expanded in expand_braces(spec)):
        name, max_length, value_list, parent, type_name, required, default = (
            re.fullmatch(COLUMN_PATTERN, column_spec).groups()
        )
        sql_type = "bigint" if parent else TYPES.get(type_name, type_name)
        allowed_values = tuple(value_list.split(",")) if value_list else ()
        expected[name] = (
            sql_type,
            max_length and int(max_length),
            allowed_values,
            parent,
            bool(required),
            default,
        )
    # Four booking types share service_bookings, so its defaults are declared per booking type.
    table_defs = [
        TABLES[table],
        *(table_def for table_def in SERVICE_TABLES if table_def.name == table),
    ]
    defaults = {
        f.name: f.default
        for table_def in table_defs
        for f in table_def.fields
        if f.name != "booking_type"
    }
    assert expected == {
        f.name: (
            f.sql_type,
            f.max_length,
            f.values,
            f.parent,
            f.required,
            defaults.get(f.name),
        )
        for f in TABLES[table].fields
    }
