"""Small input tables that exercise edge cases. All values are synthetic.

Values are sampled from small pools, so ties, shared phones, people with multiple addresses,
multi-site events and competing requests are common, as are nulls and duplicates where allowed.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import NOW, write_tables

ZIPS = ["04185"] * 3 + [
    "00001",
    "00002",
    "00003",
    "00004",
    "00005",
    "00006",
    "4185",
    "",
]
HOMES = [*ZIPS, *["04185"] * 4, "90001", "90002", "90003", "04185 "]
STATES = ["BR", "CL"] * 4 + ["BR", "DU", "ZZ", "br", "NATL"]
NAMES = [
    "ann",
    "ANN",
    "o'NEIL-roe",
    " é ",
    "",
    "x",
    "Test 1",
    "a\\b",
    "🌻 so",
    "ñu\nbo",
    "le " * 40,
]
VENUES = [
    "Library",
    "  Union \t Hall\x0b",
    "field hq\nannex",
    'The "Oak" Room, 2nd\r\nfloor',
    "Unnamed venue",
    "Private venue",
    "private venue",
    "Room tbd",
    "",
]
CITIES = [
    "elm falls",
    "Elm Falls",
    "a/b",
    "..",
    "Río O'Neil",
    "x=1%",
    " ",
    "",
    "long " * 80,
]
LISTS = ["big"] * 4 + [
    "t20200224_field_week",
    "a_EXCLUSION",
    "exclusion",
    "Zed",
    "é/1",
    "007",
    "",
]
PHONES = [9999999999] * 8 + [1005550, 11005550100, *range(1005550100, 1005559000)]
KINDS = ["signup"] * 4 + ["bulk", "bulk", "copy", "school"]
ACCOUNTS, VOTERS = 2500, 1500
DOCUMENTS = [
    '{"student_hash": "%s"}',
    ' {"script": [1], "student_hash":"%s"}\n',
    '{"student\\u005fhash": "%s"}',
    '{"old": {"student_hash": "%s"}}',
    '{"student_hash": "%s"} trailing',
    '{"student_hash": "%s"',
    '[{"student_hash": "%s"}]',
    '{"student_hash": %s}',
    '{"student_hash": "", "other": "%s"}',
]
NOTES = [
    "/event/%d/ and /event/mobilize/0101?x",
    "https://signup.example/event/%d\n/EVENT/102 /event/1234567890123456789",
    "/mobilize/%d/event/999/event/103",
    "call %d",
]


def write_edge_case_tables(folder, seed):
    """Write all input tables to ``folder`` and return its path."""
    rng = random.Random(seed)

    def pick(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_skewed(common, rare):
        return pick([common] * 12 + [rare], 0.03)

    def pick_timestamp(first_day, last_day):
        half_days = range(2 * first_day, 2 * last_day + 1)
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return pick([NOW + timedelta(hours=12 * count) + jitter for count in half_days])

    def pick_date():
        return pick([NOW.date() + timedelta(days) for days in range(-3, 9)])

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)

    def pick_name():
        return pick(NAMES), pick(NAMES)

    def pick_location():
        return pick(HOMES), pick(STATES)

    def pick_account_id():
        return pick(range(1, rng.choice([60, *[ACCOUNTS] * 9])))

    def pick_voter_id():
        return pick(range(1, rng.choice([60, *[VOTERS] * 9])))

    def pick_external_id():
        return pick([f"{prefix}{rng.randrange(1, 60)}" for prefix in ("ak_", "dnc_")])

    def pick_downstream_ids():
        return tuple(pick([1, 2, 2**40], 0.3) for _ in range(3))

    categories = [
        "community-canvass",
        "debate-watch-party",
        "town-hall",
        "cafe-chat",
        "phone-bank",
    ]
    lookups = [
        (11 + n, "category", code, f"{code}'s café")
        for n, code in enumerate(categories)
    ]
    lookups += [
        (21, "state", "BR", "Brevania"),
        (22, "state", "CL", ""),
        (23, "state", "DU", None),
    ]
    patterns = ["test%", "%1", "_", "%\\%", "Ñ__b%", "a.n"]
    lookups += [
        (31 + n, "blocked_name", pattern, None) for n, pattern in enumerate(patterns)
    ]

    start_times = [NOW + timedelta(days) for days in range(-6, 12)] + [
        datetime(2020, 2, 25, 5, 59),
        datetime(2020, 2, 25, 6),
        datetime(2020, 3, 2, 21, 59, 59),
        datetime(2020, 3, 8, 2, 30),
    ]
    shifts = [
        (
            *(
                shift_id,
                pick([11, 12, 13, 14, 15, 15, 21], 0.02),
                pick(["Go!!", "debate", ""]),
            ),
            *(pick(CITIES), pick_skewed(ZIPS[shift_id // 3 % len(ZIPS)], "00002")),
            *(
                pick_skewed(STATES[shift_id // 3 % len(STATES)], "CL"),
                pick(["1 Elm St", ""]),
            ),
            *(
                pick(VENUES),
                pick(start_times, 0.02),
                pick_skewed("active", "Active"),
                pick_skewed(True, False),
            ),
            *(
                pick_skewed(False, True),
                pick([0, 5, 6, 30]),
                pick([4, 4, 4, 5, 24, 29, -(2**31)]),
            ),
        )
        for shift_id in range(1, 121)
    ]
    links = [
        (n, pick_skewed(100 + n // 3, 100), *pick_downstream_ids()) for n in range(125)
    ]
    links += [
        (rng.randrange(120), pick(range(100, 140)), *pick_downstream_ids())
        for _ in range(8)
    ]
    links += [(*link[:2], *pick_downstream_ids()) for link in links[::5]]
    requests = [
        (
            *(request_id, rng.choice([1, 2, 3, 4, 455, 463, 464]), rng.choice(KINDS)),
            *(pick([1, 2, 3, 0]), pick(range(99, 141)), pick(range(125))),
            *(
                pick([0, 5, 10, 20, 40, -1]),
                pick([0, 4, 5, 5, 5, 5, 6]),
                pick_date(),
                pick_date(),
            ),
            *(
                pick(["Canvass", "canvass", ""]),
                pick(["See you.", ""], 0.4),
                pick(["/a", "/b"]),
            ),
            *(
                *pick_downstream_ids(),
                pick(["Oak U", "Elm U"]),
                pick([note % 110 for note in NOTES]),
            ),
        )
        for request_id in range(1, 121)
    ]
    zip_codes = sorted(set(HOMES))
    zip_pairs = [
        (zip_1, zip_2, 30.0 if zip_2.startswith("9") and zip_1 in ZIPS else distance)
        for zip_1 in zip_codes
        for zip_2 in zip_codes
        if (distance := pick([0.0, 5.0, 5.0, 10.0, 20.0, 20.1, 35.5], 0.35)) is not None
    ]
    accounts = [
        (n, *pick_name(), *pick_location(), pick_timestamp(-16, 0))
        for n in range(1, ACCOUNTS - 9)
    ]
    contacts = [
        (
            *(
                contact_id,
                pick([1, pick_account_id(), pick_account_id()], 0.6),
                pick_voter_id(),
            ),
            *(
                pick([1, 1, 1, 2, 2, 3, 4, 5, 0, 9]),
                pick_skewed(True, False),
                *pick_name(),
                *pick_location(),
            ),
            pick([document % rng.randrange(60) for document in DOCUMENTS], 0.5),
            *(
                pick(["text", "door"]),
                pick_timestamp(-20, 0),
                NOW - timedelta(days=rng.randrange(20)),
            ),
        )
        for contact_id in range(2000)
    ]
    phones = [
        (pick(PHONES, 0.1) or rng.choice(PHONES[:70]), *owner_ids, pick_skewed(1, 2))
        for _ in range(2500)
        for owner_ids in [
            (pick_account_id(), pick([pick_voter_id()], 0.95)),
            (None, pick_voter_id()),
        ]
    ]
    constituents = [
        (
            rng.choice(["union_members", "student"]),
            pick_external_id(),
            *pick_name(),
            pick(PHONES),
            *pick_location(),
        )
        for _ in range(300)
    ]
    students = [
        (
            *(pick([str(rng.randrange(60))] * 9 + [""]), pick(range(60))),
            *(
                rng.choice(["roster", "app", "other"]),
                *pick_name(),
                pick(PHONES[:12], 0.4),
            ),
            *(
                pick(PHONES),
                pick(["100-555-0100", "0005550100", "(100) 555-0100", "1005550100\n"]),
            ),
            *(*pick_location(), pick(["Oak U", "Oak U", "Elm U", "OAK U"])),
        )
        for _ in range(400)
    ]
    cell_formats = ["+1%d"] * 6 + ["%d", "%d ", "call %d\n", "%.0s"]
    past_lists = [
        (
            *(rng.choice(LISTS), pick_external_id(), *pick_name()),
            *(
                pick([fmt % rng.choice(PHONES[:70]) for fmt in cell_formats]),
                pick(HOMES),
            ),
            *(
                pick(range(125)),
                pick_date(),
                pick(CITIES),
                pick(VENUES),
                pick(["1 Elm St", "", "#2"]),
            ),
            *(
                pick(["DEBATE night", "Canvass"]),
                pick(["See you.", ""]),
                pick_timestamp(-12, 1),
            ),
            pick([True, False, False]),
        )
        for _ in range(600)
    ]
    ledger = [
        (
            rng.randrange(1, 5),
            rng.choice([*LISTS, "gone"]),
            pick(STATES),
            pulled_at,
            pick_date(),
        )
        for pulled_at in rng.choices(
            [NOW - timedelta(hours=12 * n) for n in range(8)], k=20
        )
    ]
    ledger.append((1, "t20200224_field_week", "BR", NOW, date(2020, 3, 1)))

    return write_tables(
        folder,
        lookups=lookups,
        shifts=shifts,
        shift_links=add_duplicates(links),
        job_requests=requests,
        zip_pairs=zip_pairs,
        accounts=accounts,
        contacts=add_duplicates(contacts),
        phones=add_duplicates(phones),
        constituents=add_duplicates(constituents),
        students=add_duplicates(students),
        past_lists=add_duplicates(past_lists),
        ledger=add_duplicates(ledger),
        pledge_cards=[(n, *pick_name(), pick(PHONES), pick(HOMES)) for n in range(100)],
    )
