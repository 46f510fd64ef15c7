"""A small edge-case dataset. All data, including the malformed export lines, is synthetic.

Metrics are sampled from very few values, so ties, zero denominators and sums that cancel out are common.
"""

import random
from datetime import date, datetime, timedelta

from adlens.platforms import PLATFORM_NAMES, PLATFORMS, Platform
from adlens.schemas import CORE_SCHEMA
from tests.support import make_export_file

# Covers a year boundary, a one-week gap and a gap of more than two months.
DATES = [
    date(2024, 12, 20) + timedelta(days=n)
    for n in (*range(17), *range(24, 33), *range(100, 104))
]

NAMES = [
    "Search_Brand_Terms",
    "Search_Brand_Terms",
    "search brand__terms ",
    'Sale, "winter"',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "Été",
    "E\u0301te\u0301",
    "İndirim",
    "\U0001f381",
    "\uffee",
    "__",
    "",
    "long_" * 120,
    *(f"Plain_{i}" for i in range(30)),
]

AMOUNTS = [0.0, 0.1, 0.1, 0.2, 0.3, 0.3, -0.3, 0.7, 1.005, 2.5, 33.0, 100.0]
COUNTS = [0, 0, 1, 1, 2, 3, 4, 10]
RATES = [0.0, 0.1, 0.11, 0.5, 1.0, 1.15, 1.2, 1.3, 2.4, 2.5, 2.6, 3.0, 3.1]

MALFORMED_FIELDS = [
    *(
        "",
        '""',
        " ",
        "n/a",
        "--",
        "$9.50",
        "1e3",
        "NaN",
        "+1",
        " 7",
        "7 ",
        "1.",
        ".5",
        "-0",
        "007",
        "1.5",
        "٣",
    ),
    *('"12"', 'a"b', '"a"b', '"open', "a,b", "x\ry", "9223372036854775808"),
    *("2025-02-30", "2025-2-01", "0000-01-01", "2024-02-29", "2025-01-01 00:00"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ad_tables = {
        platform.table: _generate_ad_rows(rng, platform) for platform in PLATFORMS
    }
    return {
        **ad_tables,
        "export_files": _generate_export_files(rng, ad_tables),
        "ad_restatements": _generate_restatements(rng),
        "cpa_targets": _generate_targets(rng),
        "budget_scenarios": _generate_scenarios(rng),
        "regional_daily": _generate_regional_rows(rng),
        "holdout_tests": _generate_holdout_tests(rng),
    }


def _generate_core_row(
    rng: random.Random, report_date: date, campaign_id: str, campaign_name: str
) -> dict:
    metrics = (
        rng.choice(COUNTS) * 5,
        rng.choice(COUNTS),
        rng.choice(AMOUNTS),
        rng.choice(COUNTS),
    )
    values = (
        report_date,
        campaign_id,
        campaign_name,
        rng.choice(["1", "01"]),
        rng.choice(NAMES),
        *metrics,
    )
    return dict(zip(CORE_SCHEMA, values, strict=True))


def _generate_ad_rows(rng: random.Random, platform: Platform) -> list[dict]:
    rows = []
    for campaign_index in range(24):
        names = (
            [NAMES[0]]
            if campaign_index == 0
            else rng.sample(NAMES, rng.choice([1, 1, 1, 2]))
        )
        num_days = (
            len(DATES) - 4
            if campaign_index == 0
            else rng.choice([1, 1, 2, 2, 3, 8, 14, 22])
        )
        null_probability = rng.choice([0.1, 0.1, 0.1, 1])
        for report_date in rng.sample(DATES, num_days) + rng.sample(
            DATES, num_days // 4
        ):
            core_row = _generate_core_row(
                rng, report_date, f"{campaign_index:02d}", rng.choice(names)
            )
            row = {
                platform.own_name(column): value for column, value in core_row.items()
            }
            for column, sql_type in platform.optional.items():
                value = rng.choice(COUNTS if sql_type == "bigint" else RATES)
                row[column] = None if rng.random() < null_probability else value
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_csv_line(rng: random.Random, row: dict) -> str:
    texts = ["" if value is None else str(value) for value in row.values()]
    fields = [
        '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
        for text in texts
    ]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    return rng.choice(
        [",".join(fields)] * 20 + [",".join(fields[:-1]), "", " ", "Total,,3"]
    )


def _generate_export_files(
    rng: random.Random, ad_tables: dict[str, list[dict]]
) -> list[dict]:
    exports = []
    for platform in PLATFORMS:
        header = platform.header
        texts = [None, None, "", "", "\n", header, header + "\r\n", header + "\r"]
        for first_line in [header] * 8 + [
            header + ",",
            "\ufeff" + header,
            header.upper(),
            "",
        ]:
            line_ending = rng.choice(["\n", "\r\n"])
            lines = [
                _generate_csv_line(rng, row)
                for row in rng.choices(ad_tables[platform.table], k=30)
            ]
            texts.append(
                line_ending.join([first_line, *lines])
                + rng.choice(["", line_ending, "\r"])
            )
        exports += [(platform.name, text) for text in texts] + [
            ("billboards", texts[8])
        ]
    exports += rng.choices(exports, k=12)
    ids = rng.sample(range(1000), len(exports))
    return [
        make_export_file(file_id, *export, hour=rng.randrange(2))
        for file_id, export in zip(ids, exports, strict=True)
    ]


def _generate_restatements(rng: random.Random) -> list[dict]:
    rows = []
    for restatement_id in rng.sample(range(10_000), 200):
        report_date = rng.choice([*DATES[8:16], date(2023, 6, 1)])
        row = {
            "restatement_id": restatement_id,
            "received_at": datetime(
                2025, 1, rng.choice([1, 8, 9]), rng.choice([0, 23]), 59
            ),
            "platform": rng.choice([*PLATFORM_NAMES * 3, "Google"]),
            **_generate_core_row(
                rng, report_date, f"{rng.randrange(3):02d}", rng.choice(NAMES)
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_targets(rng: random.Random) -> list[dict]:
    return [
        {
            "platform": rng.choice([*PLATFORM_NAMES * 3, "TikTok", None]),
            "campaign_id": rng.choice([f"{i:02d}" for i in range(26)] + [None]),
            "target_cpa": rng.choice([0.1, 0.1, 0.3, 0.0, -1.0, 12.5, None]),
        }
        for _ in range(120)
    ]


def _generate_scenarios(rng: random.Random) -> list[dict]:
    selectors = [
        *(("platform", name) for name in (*PLATFORM_NAMES, "billboards", None)),
        *(("quadrant", name) for name in ("Scale", "Fix or Kill", "Reduce Cost")),
        *(("campaign_id", name) for name in ("00", "05", "none", None)),
        ("region", "google"),
        (None, "google"),
    ]
    columns = (
        "scenario",
        "source_level",
        "source_value",
        "target_level",
        "target_value",
    )
    return [
        {
            **dict(
                zip(
                    columns,
                    (f"plan {i}", *rng.choice(selectors), *rng.choice(selectors)),
                    strict=True,
                )
            ),
            "fraction": rng.choice([0.1, 0.25, 1.0, 0.0, None]),
            "cpa_degradation": rng.choice([0.15, 0.15, 0.0, -1.0, None]),
        }
        for i in range(60)
    ]


def _generate_regional_rows(rng: random.Random) -> list[dict]:
    return [
        {
            **_generate_core_row(rng, rng.choice(DATES), "00", rng.choice(NAMES[1:5])),
            "platform": rng.choice([*PLATFORM_NAMES * 9, "Google"]),
            "region": rng.choice(["north", "North", "south", "east", "", None]),
            "conversions": rng.choice([*COUNTS, -9]),
        }
        for _ in range(500)
    ]


def _generate_holdout_tests(rng: random.Random) -> list[dict]:
    region_lists = [
        None,
        [],
        ["north"],
        ["north", None, "north"],
        ["south", "nowhere"],
        ["north", "North", "south", "east"],
    ]
    return [
        {
            "test_id": i,
            "platform": rng.choice(PLATFORM_NAMES),
            "start_date": start,
            "regions": rng.choice(region_lists),
        }
        for i, start in enumerate([*DATES, date(2030, 1, 1)])
    ]
