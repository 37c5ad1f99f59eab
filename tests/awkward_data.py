"""Small input tables in which nearly every row covers an edge case.

All names, ids and malformed CSV lines are synthetic. Values are sampled from short lists so that
ties, duplicates and exact boundary values occur frequently.
"""

import random
from datetime import date, datetime, timedelta

from earnmark.sources.csv_export import HEADER

REPS = [
    ("R1", "House", "SUR", "Senior", 5000),
    ("R2", 'Íñigo "Ini", Jr.', "NORTE", "Mid", 800),
    ("R2", 'Íñigo "Ini", Jr.', "NORTE", "Mid", 800),
    ("R3", "Twin", "NORTE", "Junior", 400),
    ("R3", "Twin", "SUR ", "Senior", 1600),
    ("R4", "Twin", "NORTE", "Junior", 400),
    ("R5", None, None, None, None),
    ("R6", "Zero", "norte", "senior", 0),
    ("R7", "Line\nbreak", "SUR", "Lead", -200),
    ("R8", "Idle", "CENTRO", "Mid", 2**40),
    ("Ré", "", "😀", "Mid", 100),
    ("", " ", "～", " Mid", 100),
]
PRODUCTS = [
    ("P1", "Suite", "Software", 0.25),
    ("P2", "Rack", "Hardware", 0.125),
    ("P2", "Rack", "Hardware", 0.125),
    ("P3", "Care", "Services", 0.333),
    ("P3", "Care", "services", 0.1),
    ("P3", "Care", "Services", None),
    ("P4", None, None, None),
    ("P5", "x" * 5000, "Software", 27.5),
    ("P6", "Loss leader", None, -0.05),
    ("P7", "Free", "Hardware", 0.0),
    ("P8", "Unsold", "", 0.4),
]
REP_IDS = ["R1"] * 6 + [
    "R2",
    "R3",
    "R4",
    "R5",
    "R6",
    "R7",
    "Ré",
    "RÉ",
    " r2",
    "R9",
    "",
    None,
]
PRODUCT_IDS = ["P1"] * 6 + [
    "P2",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P7",
    "p1 ",
    "P9",
    "",
    None,
]
AMOUNTS = [100.0] * 5 + [
    6.25,
    0.01,
    250.5,
    400.0,
    33.33,
    800.0,
    -100.0,
    -400.0,
    0.0,
    None,
]
STATUSES = ["closed"] * 12 + ["pending"] * 4 + ["Closed", " closed", "", None]

START_DATES = [
    date(2022, 12, 29),
    date(2023, 5, 30),
    date(2023, 12, 29),
    date(2024, 2, 27),
]
START_DATES += [date(2024, 6, 28), date(2024, 9, 29), date(2024, 12, 28)]

MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    ",,,,,",
    '"","","","","",""',
    '"T,1","R""2","P1","12.50","2024-10-02","closed"',
    '"""",R1,P1,1,2024-10-02,closed',
    'T2,R"1,P1,1,2024-10-02,closed',
    'T3,"R1"x,P1,1,2024-10-02,closed',
    'T4,"R1,P1,1,2024-10-02,closed',
    "T5;R1;P1;1;2024-10-02;closed",
    "T6,R1,P1,1,2024-10-02",
    "T7,R1,P1,1,2024-10-02,closed,",
    'T8,R1,P1,1,2024-10-02,"' + 'long ""text"", ' * 5000 + '"',
    *(
        f"T9,R1,P1,{amount},2024-10-02,closed"
        for amount in (
            "NaN",
            '"1,5"',
            "1.234",
            "1.",
            ".5",
            " 1",
            "1\u2028",
            "١",
            "-0.00",
            "0",
            "007",
        )
    ),
    *(
        f"T10,R1,P1,1,{day},closed"
        for day in (
            "2023-02-29",
            "2024-02-29",
            "2024-1-02",
            "02-10-2024",
            "0000-01-01",
            "1500-03-01",
        )
    ),
]

QUALITY_RULES = [
    (1, "not_null", "date", None, None, None, None),
    (2, "not_null", "ingested_at", None, None, None, None),
    (3, "between", "amount", None, 0.01, 100.0, None),
    (4, "between", "commission_amt", None, 1e-30, 1e300, None),
    (5, "between", "quota", None, None, None, None),
    (6, "between", "date", None, 0.0, 1.0, None),
    (7, "in_set", "region", None, None, None, ["SUR", None]),
    (8, "in_set", "tier", None, None, None, None),
    (9, "in_set", "amount", None, None, None, ["100.0"]),
    (10, "greater_than", "quota", "commission_amt", None, None, None),
    (11, "greater_than", "amount", None, None, None, None),
    (12, "greater_than", "amount", "tier", None, None, None),
    (13, "unique", "commission_amt", None, None, None, None),
    (14, "sorted", "date", None, None, None, None),
    (2**40, "unique", "txn_id", None, None, None, None),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    sales = [_random_deal(rng) for _ in range(600)]
    sales += rng.choices(sales, k=40)
    sales += [
        (
            "TXN999999999999999999",
            "R4",
            "P5",
            9999999999.99,
            date(2024, 12, 31),
            "closed",
        ),
        ("TXN1000000000000000000", "R1", "P1", 100000.0, date(2023, 8, 1), "closed"),
        ("TXN0\n", "R1", "P1", 100000.01, date(2023, 9, 1), "closed"),
    ]
    return {
        "sales_transactions": sales,
        "sales_reps": REPS,
        "products": PRODUCTS,
        "txn_csv_lines": _generate_export_lines(rng, sales),
        "txn_changes": _generate_changes(rng),
        "rep_revisions": _generate_revisions(rng),
        "reporting_lines": _generate_reporting_lines(),
        "rate_plans": [
            ("flat", "Mid", 0.0555),
            ("flat", "Senior", 0.0555),
            ("lead", "Lead", 1.5),
        ],
        "quality_rules": QUALITY_RULES,
        "payouts": _generate_payouts(rng),
    }


def _generate_payouts(rng: random.Random) -> list[tuple]:
    amounts = [None, 0.0, 0.99, 1.0, -1.0, 250.0, 9999999999.99]
    payouts = [
        (
            payout_id,
            rng.choice(REP_IDS),
            rng.choice([_random_date(rng)] * 9 + [None]),
            rng.choice(amounts),
            None,
        )
        for payout_id in range(80)
    ]
    return payouts + payouts[:9]


def _random_date(rng: random.Random) -> date:
    return rng.choice(START_DATES) + timedelta(days=rng.randrange(6))


def _random_deal(rng: random.Random) -> tuple:
    txn_number = rng.randrange(900)
    txn_id = rng.choices(
        [f"TXN{txn_number:010d}", f"TXN{txn_number}", f"txn{txn_number} ", None],
        [20, 1, 1, 1],
    )
    txn_date = _random_date(rng) if rng.random() < 0.95 else None
    foreign_keys = rng.choice(REP_IDS), rng.choice(PRODUCT_IDS)
    return (*txn_id, *foreign_keys, rng.choice(AMOUNTS), txn_date, rng.choice(STATUSES))


def _generate_export_lines(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    deals = sales[:300] + [_random_deal(rng) for _ in range(60)]
    lines = [
        ",".join("" if value is None else str(value) for value in deal)
        for deal in deals
    ]
    files = {
        "main.csv": [HEADER, *lines],
        "odd/name: 100% + é.csv": [HEADER, *MALFORMED_LINES],
        "part.csv": [HEADER, *lines[:30]],
        "_part_again.csv": [HEADER, *lines[:30]],
        "part_reversed.csv": [HEADER, *lines[29::-1]],
        "numeric.csv": [HEADER, "1,2.5,,3,2024-10-01,2024-10-01"],
        "header_only.csv": [HEADER],
        "headless.csv": lines[:3],
        "blank_first.csv": ["", HEADER, *lines[:3]],
        "marked.csv": ["\ufeff" + HEADER, *lines[:3]],
        "swapped.csv": ["txn_id,product_id,rep_id,amount,date,status", *lines[:3]],
        "wide.csv": [HEADER + ",date,", *lines[:3]],
        "narrow.csv": ["txn_id,amount,note", *lines[:3]],
    }
    numbered_lines = [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    numbered_lines += [
        ("no_first_line.csv", 2, HEADER),
        ("no_first_line.csv", 5, lines[0]),
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_changes(rng: random.Random) -> list[tuple]:
    """Generate a CDC feed with one hot key, out-of-order timestamps and duplicate events."""
    # This timestamp falls in New York's daylight saving time gap.
    start = datetime(2024, 3, 10, 2, 30)
    changes = []
    for change_id in range(1, 301):
        op = rng.choice(["insert", "insert", "update", "update", "delete"])
        _, *fields, status = _random_deal(rng)
        fields.append("pending" if op == "insert" and rng.random() < 0.7 else status)
        if op == "delete" and rng.random() < 0.8:
            fields = [None] * 5
        txn_id = f"TXN{5 if rng.random() < 0.33 else rng.randrange(60):010d}"
        event_time = start + timedelta(
            hours=360 * rng.randrange(-12, 12), microseconds=rng.randrange(2)
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 500]), microseconds=rng.randrange(2)
        )
        changes.append((change_id, op, txn_id, *fields, event_time, event_time + delay))
    return changes + rng.choices(changes, k=30)


def _generate_revisions(rng: random.Random) -> list[tuple]:
    revisions = [
        (
            revision_id,
            rng.choice(["R1", "R1", "R2", "R3", "R9", "R10"]),
            *rng.choice(REPS[2:7])[1:],
            _random_date(rng),
        )
        for revision_id in range(60)
    ]
    revisions += [(60, *REPS[6], date(2024, 12, 31)), (61, *REPS[5], date(2025, 1, 1))]
    return revisions + revisions[:5]


def _generate_reporting_lines() -> list[tuple]:
    tree = [
        ("R1", None),
        ("R2", "R1"),
        ("R8", "R1"),
        ("C0", "R2"),
        ("R9", "gone"),
        ("", "R9"),
    ]
    chain = [(f"C{level + 1}", f"C{level}") for level in range(9)]
    cycles = [
        ("R3", "R4"),
        ("R4", "R5"),
        ("R5", "R3"),
        ("A", "R6"),
        ("R6", "R4"),
        ("R7", "R7"),
    ]
    return tree + chain + cycles
