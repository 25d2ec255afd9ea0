"""Generate a small random store consisting mostly of edge-case values.

Values are sampled from small pools so that ties, duplicate names, nulls, unknown ids and boundary
dates often coincide. All names, addresses and numbers are synthetic, and much of the text is
intentionally malformed.
"""

import csv
import json
import random
from decimal import Decimal

from tests.support import csv_line, day, moment
from tourledger.model.exports import LAYOUTS
from tourledger.model.fields import FieldType
from tourledger.model.tables import (
    AIR,
    AUDIT_LOG,
    INVOICES,
    REQUEST_TABLES,
    CHAUFFEUR_BOOKINGS,
    SERVICE_TABLES,
    SERVICES,
    HOTEL_BOOKINGS,
    STORE_TABLES,
)

CLIENT_NAMES = [
    "Blue Owls",
    "blue owls",
    "Blué Owls ",
    'The "Kites", Ltd',
    "NA",
    "Zed\xa0Trio",
]
FIRST_NAMES = ["Ana", "BO", "Zoë"]
LAST_NAMES = ["Ovándrek", "ovandrek", "Tolmarith", "O'Hara-Li"]
CODES = [
    "AB12",
    "ab12",
    " AB12\t",
    "ÁB12",
    "007",
    "7",
    "",
    "4111-1111 1111",
    "ab12\xa0",
    "ab12 ",
]
DAY_OFFSETS = [
    -600,
    -517,
    -152,
    -151,
    -40,
    -1,
    0,
    0,
    1,
    2,
    5,
    29,
    30,
    31,
    91,
    92,
    180,
    181,
]
AMOUNTS = ["0", "0.01", "-5.50", "100", "999.99"]
MINUTE_OFFSETS = [-70000, -66240, -66239, 0, 0, 29, 30, 59, 60, 90, 121]

CELL_SAMPLES = {
    FieldType.DATE: (
        [
            "2025-06-01",
            "6/2/2025",
            "07/01/2025 10:30pm",
            "JUNE 7, 2025",
            "\t03jun2025\xa0",
        ],
        ["2/30/2025", "3/7/25", "soon", "2025-06-01x", " 2025-06-05T01", "45812"],
    ),
    FieldType.TIME: (
        ["7:05", "19:05:30", "12:00am", " 12:30 PM"],
        ["24:00", "0:30 am", "noon", "7:5"],
    ),
    FieldType.MONEY: (
        ["$1,234.50", "1e3", " -.5 ", "7.", "0.005", "99999999.994"],
        ["14%", "(5)", "$", "99999999.995", "1e50", "1 000"],
    ),
    FieldType.INT: (["3", " +4 ", "-0"], ["2.0", "2147483648", "two"]),
    FieldType.BOOLEAN: (["TRUE", "true", "false"], [" true", "yes"]),
}
PAYLOAD_SAMPLES = {
    FieldType.BIGINT: (
        ["1", "2", "003"],
        ["99", "-1", "1.0", "+1", "", "1\n", "9223372036854775808"],
    ),
    FieldType.INT: (["0", "-30"], ["2147483648", " 1", "1e2"]),
    FieldType.MONEY: (
        ["100", "100.00", "-0.005", "0.01"],
        ["99999999.995", "1e3", ".5", "$1"],
    ),
    FieldType.PERCENT: (["2.5"], ["999.995"]),
    FieldType.DATE: (
        ["2025-06-01", "2024-02-29"],
        ["2025-02-29", "2025-6-1", "2025-06-01 "],
    ),
    FieldType.TIME: (["19:05:00"], ["24:00:00", "7:05:00"]),
    FieldType.BOOLEAN: (["true", "false"], ["TRUE", "1"]),
    FieldType.ID_LIST: (
        ["[]", " [1, null] "],
        ["[1,]", '["1"]', "[1.0]", "7", "", "[1", "null"],
    ),
}


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        table.name: [_random_stored_row(rng, table) for _ in range(12 if i < 3 else 90)]
        for i, table in enumerate(STORE_TABLES)
    }
    tables[SERVICES.name] = [
        {
            **_random_stored_row(rng, table),
            "booking_id": booking_id,
            "booking_type": table.booking_type,
        }
        for table in SERVICE_TABLES
        for booking_id in range(1, 25)
    ]
    for user, role in zip(tables["app_users"], ("admin", "agent")):
        user.update(
            user_role=role, is_active=True, clients_access_to=[2, None, 2, 400, 3]
        )
    tables[AUDIT_LOG.name] = [_random_audit_entry(rng) for _ in range(300)]
    requests = [_random_request(rng, request_id) for request_id in range(900)]
    tables["write_requests"] = requests + rng.sample(requests, 90)
    tables["export_records"] = [
        record
        for layout in LAYOUTS.values()
        for file_index in range(6)
        for record in _random_export_file(rng, layout, file_index)
    ]
    return tables


def _random_text(rng, field):
    pools = {
        "client_name": CLIENT_NAMES,
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
    }
    if field.name == "middle_name":
        return rng.choice([None, None, "", "Lee"])
    return rng.choice(field.values or pools.get(field.name, CODES))


def _random_stored_row(rng, table):
    factories = {
        FieldType.BIGINT: lambda: rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 12, 13, 400]),
        FieldType.INT: lambda: rng.choice([0, 30]),
        FieldType.MONEY: lambda: Decimal(rng.choice(AMOUNTS)),
        FieldType.PERCENT: lambda: Decimal(3),
        FieldType.DATE: lambda: day(rng.choice(DAY_OFFSETS)),
        FieldType.TIME: lambda: "07:05:00",
        FieldType.TIMESTAMP: lambda: moment(rng.choice(MINUTE_OFFSETS)),
        FieldType.BOOLEAN: lambda: rng.random() < 0.7,
        FieldType.ID_LIST: lambda: rng.choices(
            [1, 1, 2, 3, None, 400], k=rng.randrange(4)
        ),
    }
    return {
        field.name: (
            factories[field.kind]()
            if field.kind in factories
            else _random_text(rng, field)
        )
        for field in table.fields[1:]
        if not field.extra
        if field.required or rng.random() < (0.15 if "ff" in field.name[:2] else 0.7)
    }


def _random_payload(rng, fields, spoil):
    def random_value(field):
        valid, invalid = PAYLOAD_SAMPLES.get(
            field.kind, (None, ["é" * 256, " Sent", ""])
        )
        if rng.random() < spoil:
            return rng.choice([*invalid, None])
        if field.unique:
            return rng.choice(
                ["ab12", f"n{rng.randrange(30)}", f"Ñ{rng.randrange(30)}"]
            )
        value = rng.choice(valid) if valid else _random_text(rng, field)
        return (
            value.upper()
            if field.values and rng.random() < 0.3
            else value and value[:10]
        )

    payload = json.dumps(
        {field.name: random_value(field) for field in fields} | {"created_at": "never"}
    )
    return rng.choice(
        [payload] * 25 + [payload[:-3], payload + "x", f"[{payload}]", None]
    )


def _random_request(rng, request_id):
    table = rng.choice([*REQUEST_TABLES, *[HOTEL_BOOKINGS, INVOICES] * 4])
    change_kind = rng.choice(
        ["INSERT", "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]
    )
    fields = [
        field
        for field in table.writable
        if rng.random() < (0.97 if field.required and change_kind == "INSERT" else 0.15)
    ]
    return {
        "request_id": request_id,
        "requested_at": moment(rng.choice(MINUTE_OFFSETS)),
        "table_name": table.name,
        "change_kind": change_kind,
        "record_id": rng.choice([None, None, 1, 1, 2, 95, 96, rng.randrange(120)]),
        "payload": (
            None
            if change_kind == "DELETE"
            else _random_payload(rng, fields, spoil=0.08)
        ),
    }


def _random_audit_entry(rng):
    table = rng.choice(
        [AIR, HOTEL_BOOKINGS, HOTEL_BOOKINGS, CHAUFFEUR_BOOKINGS, INVOICES]
    )
    fields = [
        f
        for f in table.writable
        if rng.random() < (0.7 if "status" in f.name else 0.15)
    ]
    return {
        "table_name": table.name,
        "record_id": rng.choice([1, 1, 2, 3, 4, 5, 95, 96]),
        "change_kind": rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
        "user_id": rng.choice([None, 1, 2, 3, 400]),
        "changed_fields": rng.choice(
            [None, [None, "Zed"], [field.name for field in fields]]
        ),
        "old_values": _random_payload(rng, fields, spoil=0.2),
        "new_values": _random_payload(rng, fields, spoil=0.2),
        "changed_at": rng.choice([None, *map(moment, MINUTE_OFFSETS)]),
    }


def _random_cell(rng, field):
    if rng.random() < 0.05:
        return rng.choice(
            ["", "NA", "null", " " if field.kind in CELL_SAMPLES else "#N/A"]
        )
    if field.parent == "client_accounts":
        return rng.choice([*CLIENT_NAMES, "Blue Owl", "Newcomers"])
    if field.parent == "travelers":
        return f"{rng.choice(LAST_NAMES)}/{rng.choice(FIRST_NAMES)}".upper()
    valid, invalid = CELL_SAMPLES.get(
        field.kind, (None, ["é" * 256, 'two\r\nlines, "quoted"', "Na"])
    )
    if rng.random() < (0.15 if valid else 0.02):
        return rng.choice(invalid)
    if field.unique:
        return rng.choice(["AB12", f" u{rng.randrange(9)}", f"Ü{rng.randrange(9)}"])
    value = rng.choice(valid) if valid else _random_text(rng, field) or ""
    return value.lower() if field.values else value[:10]


def _random_export_file(rng, layout, file_index):
    factories = {
        column.header: lambda column=column: _random_cell(
            rng, layout.table[column.target]
        )
        for column in layout.columns
        if rng.random() < (0.98 if layout.table[column.target].required else 0.7)
    }
    factories["NAME"] = lambda: rng.choice(
        ["Ana Tolmarith", "ovándrek,  bo", "ZOË/O'HARA-LI", ","]
    )
    factories["Agent Email"] = lambda: rng.choice(CODES)
    if file_index == 5:
        factories[rng.choice(["Net Rate", "Hotel"])] = lambda: "1"
    headers = rng.sample(list(factories), len(factories))
    headers += headers[:1] * (file_index == 3)
    header_line = "\N{ZERO WIDTH NO-BREAK SPACE}" * (file_index == 2) + csv_line(
        headers
    )

    def random_line():
        fields = [factories[header]() for header in headers]
        valid_line = csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        edge_cases = [
            None,
            "",
            ",NA",
            valid_line + ",",
            valid_line + '"',
            valid_line + "\n",
            csv_line(fields[:-1]),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.1 else valid_line

    lines = [random_line() for _ in range(1 if file_index < 2 else 12)]
    return [
        {
            "file_name": f"{layout.kind} {file_index}+é%.csv",
            "export_kind": layout.kind,
            "exported_at": moment(-file_index),
            "header_line": header_line
            + '"' * (file_index == 4 and layout.kind == "other"),
            "record_text": text,
        }
        for text in lines + lines[:1]
    ]
