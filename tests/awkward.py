"""Small input tables with realistic data quality problems.

All test data is synthetic, including the deliberately corrupted text.
"""

import datetime
import math
import random

from tests.support import parse_date, make_raw_file_lines

STATUSES = [
    *("01 Early Contract", "02 In Contract", "03 Soon to be OOC"),
    *("04 Coming OOC", "05 Newly OOC", "06 OOC"),
    *("06 ooc", "06 OOC ", "", "Missing", None),
]
TECHNOLOGIES = ["FTTC", "MPF", "FTTP", "GFAST", "mpf", "Ωmega", "Missing", None]
CHANNELS = [
    *("Online - Affiliate", "Online - Search", "Online - Ambient", "Online - Other"),
    *(
        "Migrated Customer",
        "Inbound",
        "Partners",
        "Retail",
        "Webchat",
        "Field",
        "Outbound",
    ),
    *("Other", "Unknown", " Retail", "｡", "\U0001f600", "", None),
]
PACKAGES = [
    *(
        "Fibre 65 FTTC",
        'It\'s \\ "Plus" ${spark.app.name} 35',
        "Rare",
        "Other_Package",
        None,
    ),
    *(
        "500 fttp-cf VoIP",
        "900/150 FTTP-OR data only",
        "BB with chat SMPF",
        "CinéTV 250",
        "",
    ),
    *(
        "Voice Only WLR",
        "x_MPF_35",
        "IPTV 1500",
        "BB (IPS)",
        "\U0001d400TV GFast",
        "TV\n",
    ),
    "Recall " * 90 + "tv",
]
CALL_TYPES = [
    *("Tech", "TECH", "CS&B", "Loyalty", "loyalty", "Customer Finance", "FTTP"),
    *(" Tech", "Tech\n", "Réclamations", "", None),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
EDGE_CASE_VOLUMES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1,204.50",
        "88 MB",
        "1_000",
    ),
    *("1d", "2f", "0x1p3", "\t5", "5\n", "٣", ".", "e5", "1e", "--1", "1 2"),
    *(" 7 ", "-1", "+.5", "5.", "1E2", "1e-999", "0", "-0"),
]
EDGE_CASE_CALL_LINES = [
    "",
    " ",
    ",,,,",
    '"","","","",""',
    '"c01","2024-03-05","Tech, ""urgent""","12.5","-1"',
    "c01,2024-03-05,NA,nan,None",
    "c02,2031-03-05, Tech ,1e2,.5",
    "c02,2024-02-30,Tech,1,1",
    "c02,2024-3-5,Tech,1,1",
    "c02,0000-01-01,Tech,1,1",
    "c02,2024-03-05 10:00,Tech,1,1",
    "c02,2024-03-05,Tech,inf,1",
    "c02,2024-03-05,Tech,1,1e999",
    "c02,2024-03-05,Tech,1d,1",
    "c02,2024-03-05,Tech,1",
    "c02,2024-03-05,Tech,1,1,",
    'c02,2024-03-05,"Tech,1,1',
    'c02,2024-03-05,"Te"ch,1,1',
    'c02,2024-03-05,Te"ch,1,1',
    "#c02,2024-03-05,back\\slash,1,1",
]
EDGE_CASE_CEASE_LINES = [
    "",
    "c03,2025-12-24,null,moved,Relocation",
    "stranger,2031-01-01,,,",
    ",2031-01-01,,,",
    'c04,2024-02-10,2023-01-01,"' + 'long, ""quoted"" ' * 2000 + '",N/A',
    "c05,2024-02-10,soon,,",
    "c06,N/A,,,",
]

HOT_CUSTOMER_ID = "c00"
_UNKNOWN_CUSTOMER_IDS = ["C01", "c01 ", "stranger", None]


def _random_date(rng: random.Random) -> datetime.date | None:
    if rng.random() < 0.03:
        return None
    return parse_date("2023-10-01") + datetime.timedelta(rng.randrange(775))


def _random_snapshot(
    rng: random.Random, customer_id: str, month: datetime.date
) -> tuple:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    return (
        customer_id,
        month,
        rng.choice(STATUSES),
        maybe_null(rng.choice([0, 0, 0, 1, 4])),
        maybe_null(0),
        maybe_null(rng.randrange(-600, 700, 5)),
        rng.choice(TECHNOLOGIES),
        maybe_null(rng.choice([0, 35, 65, 65, 900, -10])),
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.2 else rng.randrange(400) / 4,
        rng.choice(CHANNELS),
        PACKAGES[min(rng.randrange(len(PACKAGES)), rng.randrange(len(PACKAGES)))],
        maybe_null(rng.randrange(-120, 7200, 60)),
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with ties, duplicates, conflicting records, gaps and unknown customers.

    The call and usage logs are skewed: one hot customer has about a third of the rows in each.
    """
    rng = random.Random(seed)
    customer_ids = [*(f"c{index:02d}" for index in range(60)), "", "｡", "\U0001f600"]
    months = [
        datetime.date(2023 + index // 12, index % 12 + 1, 1) for index in range(11, 35)
    ]
    months[5] = parse_date("2024-04-15")

    def random_customer_id() -> str | None:
        return (
            HOT_CUSTOMER_ID
            if rng.random() < 1 / 3
            else rng.choice(customer_ids + _UNKNOWN_CUSTOMER_IDS)
        )

    def random_duration() -> float | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else float(rng.randrange(900))
        )

    def random_volume() -> str | None:
        return (
            rng.choice(EDGE_CASE_VOLUMES)
            if rng.random() < 0.4
            else str(rng.randrange(9999))
        )

    keys = [
        (customer_id, month)
        for customer_id in customer_ids
        for month in months
        if rng.random() < 0.95
    ]
    snapshots = [_random_snapshot(rng, *key) for key in keys + rng.sample(keys, 200)]
    churned_ids = rng.choices(customer_ids[8:], k=45)
    ceases = [
        (
            customer_id,
            _random_date(rng),
            _random_date(rng),
            "text",
            rng.choice([*"abcdefghijkl", None]),
        )
        for customer_id in churned_ids + _UNKNOWN_CUSTOMER_IDS
    ]
    ceases += [
        ("c07", parse_date("2025-11-20"), None, None, "A"),
        ("stranger", parse_date("2030-01-01"), None, None, "a "),
    ]
    scores = [
        (
            (customer_id, month, model, rng.choice(EDGE_CASE_NUMBERS + [1.0, 1.5]))
            if rng.random() < 0.1
            else (customer_id, month, model, rng.randrange(201) / 200)
        )
        for customer_id, month in keys
        + rng.sample(keys, 300)
        + [("stranger", months[-1])]
        for model in ("champion", "Champion")
    ]
    scores += [(customer_id, month, "flat", 0.25) for customer_id, month in keys[::3]]
    scores += [("c01", months[0], "lonely", 0.5), ("c01", months[1], "lonely", 0.5)]
    extra_call_lines = [
        f"{random_customer_id()},{_random_date(rng)},Loyalty,{random_duration()},3"
        for _ in range(150)
    ]
    extra_cease_lines = [
        f"{customer_id},{_random_date(rng)},,,"
        for customer_id in rng.sample(customer_ids, 15)
    ]
    return {
        "customer_info": snapshots + snapshots[:50] + snapshots[:1] * 700,
        "cease": ceases + ceases[:10],
        "calls": [
            (
                random_customer_id(),
                _random_date(rng),
                rng.choice(CALL_TYPES),
                random_duration(),
                random_duration(),
            )
            for _ in range(1500)
        ],
        "daily_usage": [
            (random_customer_id(), _random_date(rng), random_volume(), random_volume())
            for _ in range(3000)
        ],
        "model_scores": scores,
        "calls_csv": make_raw_file_lines("odd.csv", *EDGE_CASE_CALL_LINES)
        + make_raw_file_lines("more.csv", *extra_call_lines),
        "cease_csv": make_raw_file_lines("odd.csv", *EDGE_CASE_CEASE_LINES)
        + make_raw_file_lines("more.csv", *extra_cease_lines),
    }
