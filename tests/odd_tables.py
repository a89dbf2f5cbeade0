"""Small test tables of edge-case rows. All IDs, addresses and malformed lines are synthetic."""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests.support import make_match_line

DAYS = [date(2024, 2, 27), date(2024, 2, 29), date(2024, 3, 1)]
RUN_DAYS = [date(2024, 2, 19), date(2024, 2, 22), date(2024, 2, 28)]

# The last two values sort differently by code point than by UTF-16 code unit.
AGSIDS = [f"s{i}" for i in range(60)] + [
    "",
    "S1",
    "c1",
    "s,1",
    "s1\u00a0",
    "null",
    "\uff5e",
    "\U0001f600",
]
COOKIES = [f"c{i}" for i in range(70)] + ["", "C1", "s1"]
SITES = [f"site{i}.example" for i in range(25)] + [
    None,
    "",
    " site1.example",
    "雾.example",
    "x" * 3000,
]
UNPARSEABLE_TIMES = [
    None,
    "",
    "2024-02-29",
    "2024-02-29T10:00:00",
    "1709200000",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-13-01 10:00:00",
    "2024-02-29 24:00:00",
    "2024-02-29 10:00:60",
    "2024-02-29 1:00:00",
    "2024-02-29 10:00:00\n",
    " 2024-02-29 10:00:00",
    "2024-02-29 10:00:00.5",
    "0000-01-01 10:00:00",
    "٢٠٢٤-02-29 10:00:00",
]
# Valid edge cases: the min and max timestamps, a day in the Julian-Gregorian cutover, and a New York DST gap.
BOUNDARY_TIMES = [
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "2024-03-10 02:30:00",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "bid_log": _with_duplicates(rng, _bids(rng)),
        "idmap_lines": _with_duplicates(rng, _make_idmap_lines(rng)),
        "match_lines": _with_duplicates(rng, _make_match_lines(rng)),
        "training_rows": _make_training_rows(rng),
        "tag_lines": _with_duplicates(rng, _make_tag_lines(rng)),
        "device_tags": list(
            product((None, "", " d,1", "D1"), (None, "", "{a,b}", "a，b,c\td\n"))
        )
        * 3,
        "campaigns": [
            ("4101", 7),
            ("4207", 2_000_000),
            ("007", 1),
            ("7", 20),
            ("55", 10),
            ("66", 2**40),
        ],
        "ua_rules": _make_ua_rules(rng),
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _bids(rng: Random) -> list[tuple]:
    user_agents = [
        None,
        "",
        "unheard of",
        "a.c (x",
        "abc",
        "tok1/",
        "y" * 5000 + "Tok3/",
    ]
    user_agents += [f"Os{i % 3} Tok{i}/ Tok{i + 1}/" for i in range(58)]
    cookies = [*COOKIES, None, " c1"]
    weights = [rng.choice([1, 2, 5, 20]) for _ in cookies]
    weights[0] = sum(weights) // 2
    rows = []
    for cookie in rng.choices(cookies, weights, k=2500):
        day = rng.choice([*DAYS, date(2024, 3, 2)])
        hour = rng.randrange(24)
        delay = timedelta(
            hours=rng.choice([0] * 12 + [-2, 1, 30]), seconds=-rng.choice([0, 1, 3599])
        )
        event_time = str(datetime(day.year, day.month, day.day, hour) - delay)
        if rng.random() < 0.1:
            event_time = rng.choice(UNPARSEABLE_TIMES + BOUNDARY_TIMES)
        ip_address = rng.choice(
            [None, "", "2001:db8::1", *(f"10.0.0.{i}" for i in range(9))]
        )
        browser = rng.choice([None, ""] + ["b"] * 10)
        is_app = rng.choice([None, True] + [False] * 10)
        tenant = rng.choice(["alpha"] * 6 + ["007", "", "a/b=c%41 {x}*"])
        row = (
            cookie,
            rng.choice(SITES),
            event_time,
            ip_address,
            browser,
            rng.choice(user_agents),
            is_app,
            tenant,
        )
        rows.append((*row, day, hour))
        if rng.random() < 0.03:
            rows.append((*row, rng.choice(DAYS), hour))
    return rows


def _make_idmap_lines(rng: Random) -> list[tuple]:
    templates = ["{}\t{}"] * 8 + [
        "\x01{} \t {}\x1f",
        "{}\t{}\tmore\t\t",
        "{}\t{}\t\t",
        "{}\t{}\u2028",
    ]
    malformed = ["", "\t", "\t\t", "s1", "s1\t", "s1\t\t"]
    pairs = list(zip(AGSIDS, COOKIES)) + [
        (rng.choice(AGSIDS), rng.choice(COOKIES)) for _ in range(30)
    ]
    lines = []
    for day in DAYS:
        texts = [
            rng.choice(templates).format(*pair) for pair in pairs if rng.random() < 0.8
        ]
        lines += [
            (text, day)
            for text in [*texts, *malformed, "s2\t ", "s3\t\tx", "\tc4", " \t "]
        ]
    return lines + [(text, date(2024, 2, 28)) for text in malformed]


def _make_match_lines(rng: Random) -> list[tuple]:
    lines = []
    for cid in ("4101", "4207", "007", "7", "66", "retired", ""):
        for agsid in rng.choices(rng.sample(AGSIDS, 14) + [""], k=30):
            evid = rng.choice(["", "e1", "E1", " e2 ", "e3"])
            channel = rng.choice(["", "display", " Mail"])
            device = rng.choice(["pc"] * 4 + ["", " ", "手机"])
            line = make_match_line(
                f" {agsid}", evid, channel, device, rng.choice([cid, "other"])
            )
            line = rng.choice(
                [line] * 8 + [line + "\textra", line + "\t\t", line[:20], ""]
            )
            day = date(2024, 2, 18) + timedelta(rng.choice([0, 4, 9, 10, 11, 12, 13]))
            lines.append((line, cid, day, rng.choice([0, 9, 23])))
    return lines


def _make_training_rows(rng: Random) -> list[tuple]:
    def make_partition(
        cid: str,
        day: date,
        labels: list[int],
        size: int = 60,
        constant_features: int = 0,
    ) -> list[tuple]:
        values = [
            [1, 2, 3, 4, 5, 10, 11],
            [0.0, 1.0, 2.0, 3.0, 4.0, 6.0],
            [0.0, 1.0, 2.0, 3.0, 4.0],
            [0, 1],
            [1, 0, 2],
        ]
        values = [
            [options[len(options) > 3]] if i < constant_features else options
            for i, options in enumerate(values)
        ]
        return [
            (agsid, *map(rng.choice, values), rng.choice(labels), cid, day)
            for agsid in AGSIDS[-size:]
        ]

    first_day, second_day, third_day = RUN_DAYS
    return [
        *(row for day in RUN_DAYS for row in make_partition("4101", day, [0, 0, 1])),
        *make_partition("4207", first_day, [0, 1], size=12),
        *make_partition("4207", second_day, [0, 1]),
        *make_partition("4207", third_day, [0]),
        *make_partition("007", first_day, [0, 1], constant_features=5),
        *make_partition("7", first_day, [0, 1], constant_features=5),
        *make_partition("7", third_day, [0, 1], constant_features=1),
        *make_partition("55", first_day, [1]),
        *make_partition("55", second_day, [0]),
        *make_partition("a/b", second_day, [0, 1]),
        *make_partition("", first_day, [0, 1]),
        *make_partition("", second_day, [0, 1]),
        *make_partition("negatives", second_day, [0]),
    ]


def _make_tag_lines(rng: Random) -> list[tuple]:
    tags = ["{X:MO!C:1!V:1!T:2402200500}"] * 6
    tags += ["{C:!V:2!V:1!XT:9!t:1}", "{", "{}", "C:1}", "😀C:1😀", "{C:\u2028!T:1:2}"]
    templates = ["{},{}"] * 8 + ["{},{},,", " {},{} ", "{},{},0.5", "{},,{}"]
    malformed = ["", ",", ",,", "a,", "a"]
    lines = []
    for cid, days in {
        "4101": RUN_DAYS,
        "4207": RUN_DAYS[::2],
        "007": RUN_DAYS[:2],
        "": RUN_DAYS[1:],
    }.items():
        for day in days:
            uids = rng.choices([*AGSIDS, "stranger"], k=35)
            texts = [
                rng.choice(templates).format(uid, rng.choice(tags)) for uid in uids
            ]
            lines += [(text, cid, day) for text in [*texts, *malformed, ",t"]]
    return (
        lines
        + [(text, "007", RUN_DAYS[2]) for text in malformed]
        + [("loner,t", "a/b", RUN_DAYS[0])]
    )


def _make_ua_rules(rng: Random) -> list[tuple]:
    rules = [("agent", f"Tok{i}/", f"Family{i % 56}") for i in range(60)]
    rules += [
        ("agent", "a.c (", "Literal"),
        ("os", "Os1", "One"),
        ("os", "Os", "Other"),
        ("agent", "abc", "unknown"),
    ]
    numbered_rules = [(10 * position, *rule) for position, rule in enumerate(rules)]
    rng.shuffle(numbered_rules)
    return numbered_rules
