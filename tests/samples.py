"""Synthetic patent registers with deliberate data quality issues. No person, company or patent here is real."""

import random

SMALL_REGISTER = {
    "locations": [
        ("L1", "Austin", "TX", "US"),
        ("L2", "Osaka", "OS", "XX"),
        ("L2", "Tokyo", None, "JP"),
        ("L3", "Windhoek", None, "NA"),
        ("L4", "Berlin", None, "DE"),
    ],
    "applications": [
        ("P1", "2018-05-01"),
        ("P1", "2017-03-02"),
        ("P2", "2019-02-30"),
        ("P3", "1074-08-14"),
        ("P4", "2020-06-01"),
        (None, "2020-01-01"),
    ],
    "patents": [
        ("P1", " Widget ", "2019-01-08"),
        ("P1", "Duplicate", "2001-01-02"),
        ("P2", "Gadget", "2019-07-02"),
        ("P3", "Gizmo", "2021-03-02"),
        ("P4", "Valve", "2022-11-01"),
        ("P5", "Lever", "2022-12-06"),
        ("P6", "Spring", "not-a-date"),
        ("P7", "Antique", "1985-04-02"),
        ("P8", "Hinge", "2022-01-04"),
        (None, "No key", "2020-01-07"),
    ],
    "inventors": [
        ("P1", "I1", "Ann", "Lee", "L1"),
        ("P1", "I2", "Ken", "Ito", "L2"),
        ("P2", "I1", "Anne", "Lee", "L4"),
        ("P2", "I1", "Anne", "Lee", "L4"),
        ("P3", "I3", "Ann", "Lee", "L1"),
        ("P3", "I2", "Ken", "Ito", "L2"),
        ("P4", "I4", None, "Shilongo", "L3"),
        ("P5", "I5", None, None, "L1"),
        ("P6", "I1", "Ann", "Lee", "L1"),
        ("P6", "I2", "Ken", "Ito", "L2"),
        ("P9", "I3", "Ann", "Lee", "L1"),
        ("P5", None, "No", "Key", "L1"),
    ],
    "assignees": [
        ("P1", "C1", "Acme", None, None, "2", "L1"),
        ("P1", "C1", "Acme Inc", None, None, "2", "L1"),
        ("P1", "C2", "Nihon", None, None, "3", "L2"),
        ("P2", "C1", "Acme", None, None, "2", "L1"),
        ("P4", "C3", None, "Jo", "Ray", "4", "L1"),
        ("P5", "C4", None, None, None, "2", "L1"),
        ("P6", "C5", "Drift", None, None, "2", "L9"),
        ("P7", "C2", "Nihon", None, None, "3", "L2"),
    ],
    "classes": [
        ("P1", "257", "257/40"),
        ("P1", "257", "257/88"),
        ("P2", "257", "257/40"),
        ("P2", "D14", "D14/138"),
        ("P3", "D14", "D14/138"),
        ("P3", "257", "257/40"),
        ("P4", "002", "002/69"),
        ("P5", None, None),
    ],
    "citations": [
        ("P2", "P1", " cited by examiner "),
        ("P3", "X9", None),
        ("P9", "P1", "cited by applicant"),
    ],
}

EDGE_CASE_TEXTS = [
    'Pump, "twin" kind',
    '"Quoted" start',
    "Tab\tinside",
    "Two\nlines",
    "Windows\r\nlines",
    "Return\ronly",
    'Line\n"\nquote',
    "Ends in a backslash\\",
    '3.5" rail',
    "#hash first",
    "Ünïcödé 部品 \U0001f527",
]

UNPARSED_RECORDS = [
    ("patents", "P1\tutility\t2020-01-07\t Plain \t3"),
    ("patents", '"P2"\t"design"\t"NA"\t"A ""b""\tc\nd"\t"1"'),
    ("patents", 'P3\tutility\t NA \t3.5" rail\\\t1\tsurplus'),
    ("patents", "P4\tutility"),
    ("patents", "\t\t\t\t"),
    ("patents", "   "),
    ("patents", ""),
    ("citations", "P1\t0\t P2\tcited by other "),
    ("citations", '"P1"\t"1"\t""\t"None"\t""'),
    ("citations", 'P1\t2\tP3\t"cited" by other'),
    ("citations", 'P1\t3\t"P4\tcited by other'),
    ("citations", 'P1\t4\t"P5""'),
    ("citations", '"'),
    ("citations", "\t"),
    ("claims", "P1\t1"),
]


def generate_messy_extracts(seed=0):
    """Generate extracts with nulls, missing-value tokens, padding and blanks in every column.

    Each column is also skewed, with a single value in about a third of the rows.
    """
    rng = random.Random(seed)

    def generate_value(values):
        value = values[0] if rng.random() < 1 / 3 else rng.choice(values)
        dirty_values = [
            None,
            "",
            "NA",
            " NA ",
            "  ",
            f" {value}",
            f"{value}\N{IDEOGRAPHIC SPACE}",
            f"\t{value}\n",
        ]
        return rng.choice(dirty_values) if rng.random() < 0.12 else value

    def generate_rows(num_rows, *column_values):
        rows = [
            tuple(generate_value(values) for values in column_values)
            for _ in range(num_rows)
        ]
        return rows + rng.sample(rows, num_rows // 10)

    def generate_ids(prefix, num_ids):
        # The last two IDs sort in this order by code point, but in reverse by UTF-16 code unit.
        return [f"{prefix}{i}" for i in range(num_ids)] + [
            f"{prefix}Ａ",
            f"{prefix}\U0001d400",
        ]

    def generate_dates(start_year, end_year):
        valid_dates = [
            f"{rng.randint(start_year, end_year)}-{rng.randint(1, 12)}-{rng.randint(1, 28):02}"
            for _ in range(60)
        ]
        return [
            "2005-05-03",
            *valid_dates,
            "2020-02-30",
            "1074-01-01",
            "2001-01-01 00:00:00",
            "1975-00-00",
            "soon",
        ]

    location_ids = generate_ids("L", 15)
    class_ids = ["074", "74", "257", "D03", "d03", *map(str, range(300, 312))]
    first_names = ["Ann", "ANN", "A.", "Jürgen", "太郎"]
    last_names = ["Lee", "Ito", "O'Neil", "Lee, Jr."]
    company_names = [
        "Acme Inc.",
        "ACME, Inc",
        "Acne Inc",
        "Acmes Inc",
        "Äcme Inc",
        "Nihon",
        "Drift",
        ".",
        "a",
        None,
        None,
    ]
    titles = [
        f"{adjective} {noun}"
        for adjective in ("Sealed", "Rotary", "WOVEN")
        for noun in ("pump", "lens", "hinge")
    ]

    def generate_patents(num_rows, num_ids):
        return generate_rows(
            num_rows,
            generate_ids("P", num_ids),
            titles + EDGE_CASE_TEXTS,
            generate_dates(1986, 2026),
        )

    def generate_inventors(num_rows, num_ids):
        return generate_rows(
            num_rows,
            generate_ids("P", num_ids),
            generate_ids("I", num_ids),
            first_names,
            last_names,
            [*location_ids, "nowhere"],
        )

    def generate_assignees(num_rows, num_ids):
        return generate_rows(
            num_rows,
            generate_ids("P", num_ids),
            generate_ids("C", num_ids // 3),
            company_names,
            first_names,
            last_names,
            ["2", "3", "2.0"],
            location_ids,
        )

    return {
        "raw_locations": generate_rows(
            60,
            location_ids,
            ["Austin", "Köln", "Osaka"],
            ["TX", "OS"],
            ["US", "us", "JP", "DE", "FR"],
        ),
        "raw_applications": generate_rows(
            400, generate_ids("P", 150), generate_dates(1980, 2015)
        ),
        "raw_patents": generate_patents(450, 150),
        "raw_inventors": generate_inventors(420, 150)
        + [(f"P{n}", "never named", None, "NA", "L1") for n in range(3)],
        "raw_assignees": generate_assignees(260, 150)
        + [(f"P{n}", "never named", " ", None, "", "2", "L1") for n in range(9)],
        "raw_classes": generate_rows(
            600, generate_ids("P", 150), class_ids, ["074/1", "257/40"]
        )
        + [(None, "999", None)],
        "raw_citations": generate_rows(
            1500,
            generate_ids("P", 150),
            generate_ids("P", 30),
            ["cited by examiner", "cited by other"],
        ),
        "delta_patents": generate_patents(60, 200),
        "delta_inventors": generate_inventors(60, 200)
        + [("P1", "never named", "Now", "Named", "L2")],
        "delta_assignees": generate_assignees(60, 200),
        "tsv_records": UNPARSED_RECORDS,
    }
