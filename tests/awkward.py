"""A small help desk dataset covering the edge cases that the data model allows.

Values are sampled from short lists to make ties, boundary values and collisions common. The data
is skewed: one customer and one ticket each account for about a third of their table. All data,
including the malformed payloads, is synthetic.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from desklens import schema

_CUSTOMERS = [None, "", " cust-002 ", "cust-é", "CUST-\U0001f600", "CUST-Ａ"] + [
    f"CUST-{number:03d}" for number in range(2, 16)
]
_CATEGORIES = [None, "", *["Billing"] * 3, " billing", "Storage", "ſtorage", "Sécurité"]
_PRIORITIES = [None, "", "critical", "Low ", "hıgh", *schema.PRIORITIES * 3]
_STATUSES = [None, "closed", "On Hold", "\tNew", *schema.STATUSES * 2]
_SCORES = [None, None, None, -1, 0, 1, 2, 3, 4, 5, 5, 10]
_TEXTS = [
    None,
    "",
    "   ",
    "help",
    " HELP ",
    "help\n",
    "déjà vu",
    "DÉJÀ VU",
    "Déjà VU",
    "ERR-1000 ERR-1000,ERR-2000",
    "xERR-1000 ERR-20000 err-3000 ERR-4000x ERR-１２３４",
    "éERR-5000_ERR-6000-ERR-1000",
    "\U0001f600" + "log line\n" * 3000 + "ERR-7000",
]
_TIME_ZONES = [
    None,
    "",
    "UTC",
    "utc",
    "PST",
    "+01:00",
    "Nowhere/Town",
    "Asia/Kathmandu",
] + [
    "America/New_York",
    "Europe/Berlin",
    "Australia/Lord_Howe",
] * 2
# Dates span a leap day and the US and European daylight saving time transitions.
_BASE_DATE = datetime(2024, 2, 26, tzinfo=UTC)
_DAY_OFFSETS = [0, 3, 4, 7, 7, 7, 12, 13, 14, 14, 30, 34, 37]
_BOUNDARY_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 999_999, 1_000_000)
]
_DURATIONS = [None, None, None, -1.5, 0, 0.5, 4, 8, 24, 48, 168, 400]


def generate_edge_case_tables(
    seed: int = 1, num_tickets: int = 400
) -> dict[str, list[dict]]:
    rng = Random(seed)
    ticket_ids = [f"TICK-{number}" for number in range(num_tickets)]
    tickets = [_generate_ticket(rng, ticket_id) for ticket_id in ticket_ids]
    return {
        "support_tickets": _add_duplicates(rng, tickets),
        "ticket_updates": _add_duplicates(
            rng, _generate_change_feed(rng, ticket_ids[-60:], num_tickets)
        ),
        "ticket_inbox": _add_duplicates(
            rng, _generate_inbox_messages(rng, tickets[:100])
        ),
        "ticket_links": _generate_links(rng, ticket_ids),
        "customer_accounts": _accounts(rng),
        "sla_policies": _generate_policies(rng),
        "priority_selections": _generate_selections(),
    }


def _random_timestamp(rng: Random) -> datetime:
    hours = rng.choice([0, 9, 9, 9, 17, 23])
    minutes = rng.choice([0, 0, 10, 20, 30, 50])
    offset = timedelta(days=rng.choice(_DAY_OFFSETS), hours=hours, minutes=minutes)
    return _BASE_DATE + offset + rng.choice(_BOUNDARY_OFFSETS)


def _generate_ticket(rng: Random, ticket_id: str) -> dict:
    created_at = _random_timestamp(rng)
    hours = rng.choice(_DURATIONS)
    resolved_at = (
        None
        if hours is None
        else created_at + timedelta(hours=hours) + rng.choice(_BOUNDARY_OFFSETS)
    )
    return {
        "ticket_id": ticket_id,
        "customer_id": "CUST-001" if rng.random() < 0.4 else rng.choice(_CUSTOMERS),
        "issue_category": rng.choice(_CATEGORIES),
        "priority": rng.choice(_PRIORITIES),
        "status": rng.choice(_STATUSES),
        "creation_date": None if rng.random() < 0.05 else created_at,
        "resolution_date": resolved_at,
        "satisfaction_score": rng.choice(_SCORES),
        "description": "Help" if rng.random() < 0.4 else rng.choice(_TEXTS),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
        len(rows) // 4
    )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_change_feed(
    rng: Random, exported_ids: list[str], count: int
) -> list[dict]:
    ticket_ids = exported_ids + [f"NEW-{number}" for number in range(20)]
    changes = []
    for update_id in range(count):
        ticket_id = ticket_ids[0] if rng.random() < 0.35 else rng.choice(ticket_ids)
        change_type = rng.choice(
            ["insert", "insert", "update", "update", "update", "delete", "DELETE"]
        )
        updated_at = _random_timestamp(rng)
        delay = rng.choice([-5, 0, 3600, 3601, 3600.5, 900_000])
        header = {
            "update_id": update_id,
            "change_type": change_type,
            "updated_at": updated_at,
        }
        fields = (
            {"ticket_id": ticket_id}
            if change_type == "delete"
            else _generate_ticket(rng, ticket_id)
        )
        changes.append(
            header | {"received_at": updated_at + timedelta(seconds=delay)} | fields
        )
    return changes


def _generate_inbox_messages(rng: Random, tickets: list[dict]) -> list[dict]:
    overrides = [{}] * 8 + [
        {"ticket_id": None},
        {"ticket_id": 7},
        {"priority": True},
        {"description": {"text": "help"}},
        {"satisfaction_score": "3"},
        {"satisfaction_score": 3.0},
        {"satisfaction_score": 2**31},
        {"creation_date": "2024-02-30T09:15:00Z"},
        {"creation_date": "2024-02-05T09:15:00"},
        {"creation_date": "2024-02-05T09:15:00.25-03:30"},
        {"Priority": 1, "extra": [{"nested": None}]},
    ]
    payloads = [
        json.dumps(ticket | rng.choice(overrides), default=datetime.isoformat)
        for ticket in tickets
    ]
    payloads += [None, "", "null", "[]", "{}"]
    payloads += [f"[{payloads[0]}]", payloads[1][:-5], payloads[2] * 2]
    return [
        {
            "message_id": message_id,
            "received_at": _random_timestamp(rng),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]


def _generate_links(rng: Random, ticket_ids: list[str]) -> list[dict]:
    shuffled = rng.sample(ticket_ids, len(ticket_ids))
    chain_ids = shuffled[:70]
    cycle_ids = shuffled[70:81]
    star_ids = shuffled[81:130]
    other_ids = shuffled[130:190]
    duplicate_edges = [*zip(chain_ids, [*chain_ids[1:], "GONE-1"], strict=True)]
    duplicate_edges += zip(cycle_ids, [*cycle_ids[1:], cycle_ids[3]], strict=True)
    duplicate_edges += [(ticket_id, star_ids[0]) for ticket_id in star_ids]
    links = [(*edge, "duplicate_of") for edge in duplicate_edges]
    link_types = [None, "related_to", "duplicate_of", "duplicate_of", "Duplicate_of"]
    links += [(*rng.choices(other_ids, k=2), rng.choice(link_types)) for _ in range(60)]
    links.append((shuffled[-1], shuffled[-1], "duplicate_of"))
    return [
        dict(
            zip(
                schema.TICKET_LINK.names,
                (link_id, *link, _random_timestamp(rng)),
                strict=True,
            )
        )
        for link_id, link in enumerate(links)
    ]


def _accounts(rng: Random) -> list[dict]:
    customer_ids = ["", *(f"CUST-{number:03d}" for number in range(1, 14))]
    parents = {
        customer_id: rng.choice([None, "GONE", *customer_ids])
        for customer_id in customer_ids
    }
    parents |= {"CUST-003": "CUST-004", "CUST-004": "CUST-005", "CUST-005": "CUST-003"}
    parents |= {
        "CUST-006": "CUST-006",
        "CUST-001": "HOLDING-0",
        "HOLDING-20": "CUST-004",
    }
    parents |= {f"HOLDING-{level}": f"HOLDING-{level + 1}" for level in range(20)}
    return [
        {
            "customer_id": customer_id,
            "account_name": rng.choice([None, "Example Ltd", "Sample Inc"]),
            "support_plan": rng.choice(
                [None, "", "trial", "basic", "basic", "premium"]
            ),
            "time_zone": (
                "America/New_York"
                if customer_id == "CUST-001"
                else rng.choice(_TIME_ZONES)
            ),
            "parent_customer_id": parent_id,
        }
        for customer_id, parent_id in parents.items()
    ]


def _generate_policies(rng: Random) -> list[dict]:
    return [
        {
            "policy_id": policy_id,
            "support_plan": rng.choice(["basic", "premium"]),
            "priority": rng.choice([*schema.PRIORITIES, "Blocker"]),
            "limit_hours": rng.choice([0, 4, 8, 24]),
            "valid_from": _BASE_DATE
            + timedelta(days=rng.choice([3, 7, 7, 99]), hours=9),
        }
        for policy_id in range(30)
    ]


def _generate_selections() -> list[dict]:
    priority_lists = [
        None,
        [],
        [None],
        [""],
        ["Blocker"],
        ["High", None] * 2,
        ["Low ", "Critical"],
    ]
    return [
        {"selection_id": i, "priorities": names}
        for i, names in enumerate(priority_lists)
    ]
