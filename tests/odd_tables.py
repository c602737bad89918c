"""Small input tables covering edge cases: nulls, duplicates, ties and skewed keys.

All values, including the deliberately malformed ones, are synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_input

NAN, INF = math.nan, math.inf
WORDS = [
    "weld",
    "Weld",
    "paint",
    "CAFÉ",
    "café",
    "焊接",
    "a,b",
    "x y",
    "🌾",
    "code",
    "tile",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "talent_demand": generate_talent_records(rng, "d", 70),
        "talent_supply": generate_talent_records(rng, "s", 150),
        "provinces": [("1", "North"), ("2", " North"), ("3", None)],
        "cities": [("11", "Ash"), ("12", "Elm"), ("13", None), ("14", "Oak")],
        "city_locations": [
            ("North", "Ash", 30.0, 110.0),
            ("North", "Ash", 30.0, 110.0),
            ("North", "Elm", NAN, 120.0),
            ("North", "Elm", 31.0, 111.0),
            ("North", "Elm", 31.0, 110.5),
            ("North", "Oak", None, 112.0),
            ("north", "Oak", 32.0, 112.0),
            (None, None, 33.0, 113.0),
        ],
        "movie_ratings": ratings(rng),
        "keyed_cells": writes(rng),
        "articles": articles(rng),
        "labelled_lines": numbered(labelled_lines(rng)),
        "basket_lines": numbered(basket_lines(rng)),
        "bus_positions": positions(rng),
        "bus_sites": numbered(generate_site_lines(rng)),
        "word_list": [
            (n, word, "noun") for n, word in enumerate([*WORDS, None, "", " rare "])
        ],
    }
    for name, rows in tables.items():
        write_input(data_dir, name, rows)


def numbered(lines: list[str]) -> list[tuple[int, str]]:
    return [(3 * index - 4, line) for index, line in enumerate(lines)]


def text(rng: random.Random, words: list[str] = WORDS) -> str | None:
    parts = (
        rng.choice(words) + rng.choice([" ", " ", "  ", "\t", "\r\n"])
        for _ in range(14)
    )
    rare_terms = " ".join(f"rare{rng.randrange(60)}" for _ in range(rng.randrange(8)))
    return rng.choice([None, "", " \n", *["".join(parts) + rare_terms] * 12])


def generate_talent_records(rng: random.Random, prefix: str, n: int) -> list[tuple]:
    """Generate records on a coarse time/location grid; every third has identical content."""

    def random_timestamp() -> datetime | None:
        offset = timedelta(
            hours=3 * rng.randrange(9), minutes=rng.choice([0, 0, 20, 59.5])
        )
        return rng.choice([None, *[datetime(2024, 3, 9, 17, 10) + offset] * 9])

    def random_record() -> tuple:
        weights = ["1", "1", "2", "3", "0.5", " 4 ", "0", "-1", "2:9", "x", ""]
        keywords = ["a", "a", "b", "c", "d", "e", "A", " a", "焊", ""]
        sampled_keywords = rng.choices(keywords, k=rng.randrange(6))
        entries = (f"{keyword}:{rng.choice(weights)}" for keyword in sampled_keywords)
        return (
            rng.choice(
                [
                    None,
                    datetime(2024, 5, 31),
                    datetime(2024, 6, 1),
                    datetime(2024, 2, 2),
                ]
            ),
            rng.choice([None, "", "Weld tile", "rare3"]),
            text(rng),
            random_timestamp(),
            random_timestamp(),
            rng.choice(["1", "1", "1", "2", "3", "9", None]),
            rng.choice(["11", "12", "13", "14", "", None]),
            rng.choice([None, NAN, 0.0, -INF, 9e5, *[30 + rng.randrange(6) / 2] * 15]),
            rng.choice([None, -0.0, *[110 + rng.randrange(6) / 2] * 18]),
            rng.choice([None, ",,plain", *[",".join(entries)] * 12]),
        )

    repost = (
        None,
        "Tile",
        "tile paint",
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 9, 30),
    )
    repost += ("1", "11", 31.0, 111.0, "a:1,b:2" if prefix == "d" else "a:2,b:1")
    ids = [
        "same id",
        "",
        'a "b", c',
        "～",
        "🌾",
        *(f"{prefix}{i}" for i in range(n - 5)),
    ]
    return [
        (id_, *(repost if i % 3 == 2 else random_record())) for i, id_ in enumerate(ids)
    ]


def ratings(rng: random.Random) -> list[tuple]:
    users = ["guest"] * 8 + [
        "Guest",
        " 7",
        "7",
        "007",
        "～",
        "🌾",
        "a\nb",
        "\t",
        " ",
        "",
        None,
    ]
    users += [f"u{i}" for i in range(12)]
    movies = ["1"] * 8 + [
        "01",
        " 2 ",
        "2147483647",
        "2147483648",
        "-3",
        "3\n",
        "x",
        "",
        None,
    ]
    movies += [str(i) for i in range(2, 14)]
    scores = ["1", "2", "3", "4", "5"] * 4 + [
        "-1",
        "-1.0",
        "4.0 ",
        "3.5",
        "4.",
        "NaN",
        "",
        None,
    ]
    rows = [tuple(map(rng.choice, (users, movies, scores))) for _ in range(400)]
    return rows + [("has seen all", str(movie), "3") for movie in range(14)]


def writes(rng: random.Random) -> list[tuple]:
    columns_by_store = {
        "movies": [("movie", "moviename"), ("movie", "moviescore")],
        "user_movies": [("userinfo", "movieid"), ("userinfo", "movierank")],
        "account": [
            ("cf", "name"),
            ("cf", "age"),
            ("info", "customer_id"),
            ("info", "create_id"),
        ],
    }
    keys = ["7"] * 6 + [
        "07",
        " 7",
        "guest",
        "49999",
        "100",
        "",
        *map(str, range(1, 12)),
    ]
    values = ["4", "17", "18", "-1", " 5", "8.5", "a, b", "99999999999", "", None]
    rows = [(0, "only junk", "1", None, None, 1, "touch", None)]
    for write_no in range(1, 500):
        store = rng.choice(list(columns_by_store))
        op = rng.choice(["put"] * 20 + ["delete", "PUT"])
        column = rng.choice(columns_by_store[store] * 8 + [(None, "age"), ("cf", None)])
        cell_ms = 1_717_200_000_000 + rng.randrange(-4, 3)
        rows.append(
            (
                write_no,
                store,
                rng.choice(keys),
                *column,
                cell_ms,
                op,
                rng.choice(values),
            )
        )
    return rows + rng.sample(rows, 40)


def articles(rng: random.Random) -> list[tuple]:
    terms = {"1": "weld", "01": "weld", "2": "paint", " 2.0 ": "paint", "-0.5": "焊接"}
    terms |= {"other": "tile", "": "tile", None: "code"}
    codes = rng.choices(list(terms), k=90)
    return [
        (f"a{i}", code, text(rng, WORDS + [terms[code]] * 6))
        for i, code in enumerate(codes)
    ]


def labelled_lines(rng: random.Random) -> list[str]:
    lines = [
        "",
        "category,text",
        "no comma",
        "2,third class",
        "1,",
        "0,,late",
        " 1.0 , ",
        "-0,a,b",
    ]
    lines += ["1,50%0A off\r", "0,two\nlines"]
    term_by_label = {0: "paint", 1: "weld"}
    return lines + [
        f"{label},always {rng.choice(['tile', 'code', 'always'])} {term_by_label[label]}"
        for label in rng.choices([0, 1], k=80)
    ]


def basket_lines(rng: random.Random) -> list[str]:
    """Generate 700 baskets, so floating-point error overshoots the minimum support count of 7."""
    items = [
        "tea",
        "Tea",
        "milk",
        "jam\tbun",
        "～",
        "🌾",
        *(f"g{i}" for i in range(40)),
    ]
    lines = (
        ["", "  ", " tea  tea ", " ".join(items)] + ["rare pair"] * 7 + ["too few"] * 6
    )
    lines += ["bread butter jam"] * 233
    return lines + [
        " ".join(rng.choices(items + ["bread"] * 8, k=4)) for _ in range(450)
    ]


def positions(rng: random.Random) -> list[tuple]:
    times = [
        f"2024-05-0{day} {hour:02}:15:00" for day in (6, 7) for hour in (8, 23)
    ] * 4
    times += [
        "2024-02-30 10:00:00",
        "2024-05-06 24:00:00",
        "2024-5-6 08:15:00",
        "",
        None,
    ]
    rows = [("B0", times[0], 1, 1, times[2], 0, "R1", 151.125, 34.25)] * 150
    for _ in range(300):
        lat, lon = 151 + rng.randrange(64) / 256, 34.125 + rng.randrange(64) / 256
        anomalies = [
            (0.0, 0.0),
            (lon, lat),
            (NAN, lon),
            *((lat, x) for x in (None, -INF, 34.3, 34.35)),
        ]
        bus = rng.choice(["B1", "b1", "B2", None])
        route = rng.choice(["R1", "R2", "", None])
        report = (
            bus,
            rng.choice(times),
            1,
            rng.choice([1, None]),
            rng.choice(times),
            0,
            route,
        )
        rows.append((*report, *rng.choice(anomalies + [(lat, lon)] * 30)))
    return rows + rows[-20:]


def generate_site_lines(rng: random.Random) -> list[str]:
    lines = [
        "",
        "name,lat,lon",
        "Short,151.1",
        "Wide，151.1，34.2",
        ", 151.125 ,34.25,extra",
    ]
    lines += ["Twin,151.125,34.25", "Far,10,10"]
    return lines + [
        f"Stop,{151 + rng.randrange(8) / 32},{34.125 + rng.randrange(8) / 32}"
        for _ in range(35)
    ]
