"""Small tables made up for the tests, as unpleasant as the declared keys allow.

Values come from short lists, so that ties, repeats and boundaries are common. One booking has a
third of the changes and test rows, one patient a third of the bookings, and anything may be null.
"""

import random
from datetime import date, datetime, timedelta

from vialflow.sources.schemas import BOOKING_SCHEMA, LOOKUP_SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded  ",
    "null",
    "\\N",
    "#hash",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "\\\\n",
    "tab\there",
    "line\nbreak",
    "crlf\r\nbreak",
    "lone\rreturn",
    "\n",
    "\ufeffmark",
    "nul\0byte",
    "घंटी 🩸 é",
    "long " * 3000,
]
_TITLES = [
    "CBC",
    "cbc",
    "Cbc ",
    "",
    " ",
    "TSH, free",
    "tsh",
    "β-Hé",
    "β-he",
    "Zinc",
    "_x",
    "🩸 a",
]
_NAMES = ["Ada", "ADA ", "Ben", "", "Éva", "Cy", "Di"]
_BIRTHDAYS = [
    "1900-01-01",
    "1970-01-01",
    "2000-02-29",
    "2015-02-28",
    "2015-03-01",
    "2025-03-01",
]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.05",
    "50",
    "100.10",
    "-250.75",
    "999.99",
    "1000",
    "9999999999.99",
]
_CODES = [
    "SAVE",
    "save",
    "save ",
    "",
    "Née",
    "NÉE",
    "plain",
    "lost",
    "twice",
    "unknown",
]
_STATUSES = ["completed", "COMPLETED", "Cancelled", "cancelled ", "pending"]
_PINCODES = ["011 001", "011001", "", "011001\n"]
_SNAPSHOT_TIME = datetime(2025, 2, 28, 15)
_TIMESTAMPS = [
    _SNAPSHOT_TIME,
    _SNAPSHOT_TIME + timedelta(hours=3),
    _SNAPSHOT_TIME - timedelta(days=7),
    datetime(2025, 2, 27, 6),
    datetime(2025, 3, 1),
    datetime(2025, 1, 31, 23, 30),
    # This local time falls in the DST gap of the test session's time zone.
    datetime(2024, 3, 10, 2, 30),
]
_OFFSET_SECONDS = [0, 0, 0, 1e-6, -1e-6, 0.999999, 1800, 1800.000001, 3600, 3601, -7200]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else pick_or_null(other_values)

    def random_timestamp():
        return rng.choice(_TIMESTAMPS) + timedelta(seconds=rng.choice(_OFFSET_SECONDS))

    def make_booking(booking_id):
        days_ago = pick_or_null([-2, -1, -1, 0, 0, 0, 1, 2, 7, 8, 30, 60, 95, 365])
        row = {
            name: pick_or_null([1, 2, 3, 4, 99])
            for name in BOOKING_SCHEMA
            if name.endswith("_id")
        }
        row |= {
            name: pick_or_null(_AMOUNTS)
            for name, dtype in BOOKING_SCHEMA.items()
            if "decimal" in dtype
        }
        row |= {
            "id": booking_id,
            "booking_date": (
                None if days_ago is None else date(2025, 2, 28) - timedelta(days_ago)
            ),
            "booking_time": pick_skewed(
                32400, [-86401, -1, 0, 1799, 1800, 34199, 34200, 86399, 400000]
            ),
            "created_at": pick_or_null([random_timestamp()]),
            "customer_id": pick_or_null(range(-1, 30)),
            "family_member_id": pick_or_null([0, 0, 1, 2, 3, 99]),
            "booking_by": pick_or_null(
                ["customer", "LAB", "lab", "Admin", "admin", "admin ", ""]
            ),
            "booking_admin_type": pick_or_null(range(7)),
            "booking_tracking_id": pick_or_null(range(11)),
            "status": pick_or_null(EDGE_CASE_STRINGS),
            "booking_status": pick_or_null(_STATUSES),
            "promocode": pick_or_null(_CODES),
            "booking_note": pick_or_null(EDGE_CASE_STRINGS),
            "phlebo_id": pick_skewed(None, [1, 1, 2, 3, 4, 99]),
            "fixed_admin_commission": pick_or_null(
                ["50", row["total_admin_commission"]]
            ),
        }
        return row | (
            {"customer_id": 1, "family_member_id": 0} if rng.random() < 1 / 3 else {}
        )

    def make_person(person_id):
        names = {
            "first_name": pick_or_null(_NAMES),
            "last_name": pick_or_null(_NAMES[:4]),
        }
        gender = pick_or_null(["female", "Female", "male ", ""])
        return {
            "id": person_id,
            **names,
            "gender": gender,
            "dob": pick_or_null([*_BIRTHDAYS, "2060-06-01"]),
        }

    def random_mobile_number():
        digits = f"09876543{rng.randrange(25):02d}"
        formatted = f"+91 {digits[:5]}-{digits[5:]}"
        return pick_or_null([digits, digits, formatted, "0000000000", "12345", "none"])

    def make_booking_tests(booking_ids):
        return [
            {
                "booking_id": pick_skewed(60, booking_ids),
                "test_id": pick_skewed(1, range(-2, 44)),
            }
            for _ in range(600)
        ]

    live_ids = [-5, 0, *range(50, 150), 2**62]
    history_ids = [-5, *range(1, 80), *range(200, 300)]
    live_bookings = [make_booking(booking_id) for booking_id in live_ids]
    state_by_id = {row["id"]: row for row in live_bookings}
    changes = []
    for change_id in range(-20, 2400, 3):
        booking_id = pick_skewed(60, [*live_ids, *range(150, 170)]) or 0
        state = state_by_id.get(booking_id) or make_booking(booking_id)
        new_values, changed_columns = make_booking(booking_id), rng.sample(
            list(BOOKING_SCHEMA), rng.choice([0, 8])
        )
        state_by_id[booking_id] = state | {
            column: new_values[column] for column in changed_columns
        }
        op = rng.choice(
            ["insert", "insert", "update", "update", "update", "delete", "DELETE", "?"]
        )
        timestamps = {
            "changed_at": random_timestamp(),
            "published_at": rng.choice(_TIMESTAMPS[:5]),
        }
        changes.append(
            {"change_id": change_id, "op": op, **timestamps, **state_by_id[booking_id]}
        )
    changes += [*rng.sample(changes, 60), *[rng.choice(changes)] * 100]
    rng.shuffle(changes)

    test_types = ["test", "Test", "package", ""]
    return {
        "bookings": live_bookings,
        "history_bookings": [
            live_bookings[0],
            *[make_booking(booking_id) for booking_id in history_ids[1:]],
        ],
        "booking_tests": make_booking_tests([*live_ids, *range(150, 175)]),
        "history_booking_tests": make_booking_tests([*history_ids, 120, 999]),
        "booking_changes": changes,
        "customers": [
            make_person(customer_id) | {"mobile_number": random_mobile_number()}
            for customer_id in range(-1, 60)
        ],
        "customer_family_members": [make_person(member_id) for member_id in range(4)],
        "customer_addresses": [
            {
                "id": address_id,
                "pincode": pincode,
                "complete_address": pick_or_null(EDGE_CASE_STRINGS),
            }
            for address_id, pincode in enumerate(rng.sample(_PINCODES, 4), 1)
        ],
        "lab_tests": [
            {
                "id": test_id,
                "title": pick_skewed(None, _TITLES),
                "type": pick_or_null(test_types),
                "test_and_package_id": pick_or_null(range(-1, 12)),
            }
            for test_id in range(40)
        ],
        "tests_and_packages_masters": [
            {
                "id": master_id,
                "name": pick_or_null(_TITLES),
                "type": pick_or_null(test_types),
            }
            for master_id in range(8)
        ],
        "promocodes": [
            {"promocode": code, "promocode_category": category}
            for code, category in [
                *[
                    ("SAVE", 2),
                    ("save", 1),
                    ("save", None),
                    ("save ", 3),
                    ("née", 4),
                    ("", 2),
                ],
                *[("plain", None), ("lost", 99), ("twice", 3), ("twice", 3), (None, 1)],
            ]
        ],
        "lookups": [
            {"id": lookup_id, "kind": kind}
            | {
                column: pick_or_null(_NAMES)
                for column in ("name", "first_name", "last_name")
            }
            for kind in [*LOOKUP_SCHEMAS, "Cities", "customers"]
            for lookup_id in ([1, 2, 3, 4] if kind in LOOKUP_SCHEMAS else [1, 99])
        ],
    }
