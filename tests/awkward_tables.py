"""Source tables covering edge cases. All data, including the malformed text and files, is synthetic."""

import random
from datetime import date, datetime, timedelta

from quayside.operators.cleaning import LITERS, MONEY, TONNES
from tests.builders import HEADER, make_delivery, make_fact, make_revision

_CHOICES = {
    "commodity": [
        "Tea",
        " Tea ",
        "TEA",
        "Nuts, raw",
        "Total nuts",
        "total nuts",
        "Figs\\",
        "",
        None,
    ],
    "country": [
        *(
            "NORTH",
            " north ",
            "NORTH\t",
            "NORTH\u00a0",
            "NOR",
            "South, Rep.",
            'THE "ISLES"',
            "S\ufffdO",
            "New World",
        ),
        *(
            "OLD",
            "OLDER",
            "LOOP A",
            "INTO LOOP",
            "WORLD",
            "Rest of World",
            "World (Quantity)",
            "  ",
            "",
            None,
        ),
    ],
    "uom": [MONEY] * 8 + [TONNES] * 3 + [LITERS, "Million $ ", "million $", None],
    "category": ["Drinks", "Drinks", "Drinks ", "Nuts,\nseeds", "", None],
    "yearnum": [
        *(
            2018,
            2019,
            2019,
            2020,
            2020,
            2022,
            2023,
            2024,
            2015,
            " 2021 ",
            "2020.7",
            "2e3",
            "-0.5",
        ),
        *(2147483647, 2147483646, -2147483648, 2147483648, "NaN", "n/a", "", None),
    ],
}
_EDGE_CASE_VALUES = [
    "0",
    "-0.0",
    "-3.5",
    "4",
    "4",
    " 7.25 ",
    "1.25E+01",
    "+.5",
    "NaN",
    "1,234.5",
    "withheld",
    "",
    None,
]
_FOOTNOTES = [
    None,
    None,
    "",
    " ",
    'a "quoted", text',
    "two\r\nlines\n",
    "\\",
    "\u6570\u91cf",
]
_RELEASES = [
    date(2009, 1, 1),
    date(2015, 7, 1),
    date(2020, 1, 1),
    date(2021, 4, 1),
    date(2021, 7, 12),
]

# This local time does not exist in New York because it falls in the daylight saving time gap.
_DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)


def _random_figure(rng: random.Random) -> dict:
    value = (
        rng.choice(_EDGE_CASE_VALUES)
        if rng.random() < 0.3
        else rng.randrange(1, 4000) / 4
    )
    return {
        "foodvalue": value,
        **{name: rng.choice(options) for name, options in _CHOICES.items()},
    }


def _generate_facts(rng: random.Random) -> list[dict]:
    rows = [
        make_fact(
            rng.randrange(2500),
            commodity_id=rng.choice([*range(1, 14), None]),
            footnote=rng.choice(_FOOTNOTES),
            reported_at=rng.choice(
                [
                    None,
                    *(
                        _DST_GAP_TIMESTAMP + timedelta(days=day)
                        for day in (0, 1, 14, 15, 28)
                    ),
                ]
            ),
            release_date=rng.choice(_RELEASES),
            **_random_figure(rng),
        )
        for _ in range(4000)
    ]
    resent_rows = [{**row, "release_date": rng.choice(_RELEASES)} for row in rows[:200]]
    return [*rows, *resent_rows, make_fact(9000, footnote="x" * 30_000)]


def _generate_revisions(rng: random.Random) -> list[dict]:
    rows = [
        make_revision(
            revision_id,
            rng.choice([7, rng.randrange(2400, 2600), rng.randrange(2400, 2600)]),
            day=rng.choice([0, 0, 3, 7, 14, 21.5, 40]),
            change_kind=rng.choice(["upsert", "upsert", "delete"]),
            release_date=rng.choice([*_RELEASES, date(2001, 1, 1), date(2025, 1, 1)]),
            **_random_figure(rng),
        )
        for revision_id in range(600)
    ]
    return rows + rows[:60]


def _generate_deliveries() -> list[dict]:
    line = "Tea,North,Million $,Drinks,2020,1.5"
    malformed = f'{HEADER}\n\n{line},\nTea,North\n{HEADER}\n"Tea,North\nT"ea,a,b,c,d,e\n"Tea"x,a,b,c,d,e\n \n{line}'
    files = [
        (f"{HEADER},TariffCode\n{line},007\n{line},007\n,,,,,,\n", "utf-8"),
        (
            f'\ufeff{HEADER}\r\n"Tea, ""green""", North ,Million $,"",2020.7,NaN\r\n',
            None,
        ),
        (
            f"{HEADER}\nTh\xe9,S\xe3o,Million $,Drinks,2020,2\n".encode("iso-8859-1"),
            "iso-8859-1",
        ),
        (
            f"{HEADER}\nTh\xe9,S\xe3o,Million $,Drinks,2020,2\n".encode("iso-8859-1"),
            "utf-8",
        ),
        (f"\ufeff{HEADER}\n{line}\n", "iso-8859-1"),
        (
            ' FOODVALUE ,"yearnum",Country,UOM,country,,Port.Of `Entry`,file_id\n3,2021,A,Million $,B,x,Quay,9\n',
            None,
        ),
        ("Commodity,Country,YearNum,FoodValue,Unused\nTea,North,2020,1,x\n", None),
        (HEADER.replace(",", ";") + "\n" + line.replace(",", ";") + "\n" + line, None),
        (malformed, None),
        (malformed, None),
        (f'"{HEADER}\n{line}\n', None),
        (f"\n{line}\n", None),
        (HEADER, None),
        ("", None),
        ("", "iso-8859-1"),
    ]
    return [
        make_delivery(file_id, *file_spec, day=-300 * file_id)
        for file_id, file_spec in enumerate(files)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all six source tables with nulls, duplicates, extreme years, cyclic references and malformed files."""
    rng = random.Random(7)
    parents = {
        1: None,
        2: 1,
        3: 2,
        4: 2,
        5: 99,
        6: 7,
        7: 8,
        8: 6,
        9: 6,
        10: 10,
        11: None,
        12: 3,
    }
    recodes = [
        (1, 2),
        (2, 1),
        (3, 2),
        (3, 2),
        (4, 4),
        (5, None),
        (50, None),
        (60, 6),
        (7, 60),
        (-1, 9),
    ]
    countries = [
        ("NORTH", "Cold", None),
        ("SOUTH, REP.", None, "UNLISTED"),
        ("S\xc3O", "Warm", None),
        ("SAO", "Warm", None),
        ("OLD", "Cold", "NORTH"),
        ("OLDER", "Warm", "OLD"),
        ("LOOP A", "Warm", "LOOP B"),
        ("LOOP B", "Warm", "LOOP A"),
        ("INTO LOOP", "Warm", "LOOP A"),
        ("NEW WORLD", "Warm", "NEW WORLD"),
    ]
    return {
        "import_facts": _generate_facts(rng),
        "import_revisions": _generate_revisions(rng),
        "import_files": _generate_deliveries(),
        "commodities": [
            {"commodity_id": key, "commodity": "Line", "parent_id": parent}
            for key, parent in parents.items()
        ],
        "commodity_recodes": [
            {"old_commodity_id": old, "new_commodity_id": new, "effective_year": 2020}
            for old, new in recodes
        ],
        "countries": [
            dict(zip(("country", "region_name", "successor"), row)) for row in countries
        ],
    }
