"""Tests on small synthetic tables with hand-computed expected results."""

from datetime import datetime

import pytest

from affinity.plans import buses, keywords, matching, ratings, stores
from tests.support import collect_sorted_rows, write_input


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        for name, rows in tables.items():
            write_input(tmp_path, name, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def put(
    write_no: int, row_key: str, qualifier: str, timestamp_ms: int, value: str
) -> tuple:
    return write_no, "movies", row_key, "movie", qualifier, timestamp_ms, "put", value


def delete(write_no: int, row_key: str, timestamp_ms: int) -> tuple:
    return write_no, "movies", row_key, None, None, timestamp_ms, "delete", None


WRITES = [
    put(1, "1", "moviename", 20, "Newer"),
    put(2, "1", "moviename", 10, "Late but older"),
    *[put(3, "1", "moviescore", 10, "7.5")] * 2,
    put(4, "2", "moviename", 10, "Deleted in the same millisecond"),
    delete(5, "2", 10),
    put(6, "3", "moviename", 10, "Deleted"),
    delete(7, "3", 15),
    put(8, "3", "moviescore", 16, "n/a"),
]


def test_movie_titles(run):
    actual = run(ratings.movie_title_lookup, keyed_cells=WRITES)
    assert actual == [(1, "Newer", 7.5), (3, "", None)]


def test_store_counts(run):
    assert run(stores.cells_row_counts, keyed_cells=WRITES) == [("movies", 2, 3, 1, 8)]


def test_geo_enrichment_and_supply_gap(run):
    tables = {
        "provinces": [("1", "North"), ("2", "South")],
        "cities": [("11", "Ash")],
        "city_locations": [
            ("North", "Ash", 30.0, 110.0),
            ("North", "Ash", 31.0, 100.0),
        ],
        "talent_demand": [
            {
                "id": "a",
                "province_code": "1",
                "city_code": "11",
                "words": "weld:1,weld:2,tile:0",
            },
            {
                "id": "b",
                "province_code": "9",
                "city_code": "11",
                "words": "weld:1",
                "lat": 5.0,
            },
        ],
        "talent_supply": [
            {"id": "a", "province_code": "1", "words": "weld:3,broken"},
            {"id": "c", "province_code": "2", "city_code": "11", "words": "tile:1"},
        ],
    }
    assert run(keywords.talent_geo_enrich, **tables) == [
        ("demand", "a", "North", "Ash", 31.0, 100.0, True),
        ("demand", "b", None, "Ash", 0.0, 0.0, False),
        ("supply", "a", "North", None, 0.0, 0.0, False),
        ("supply", "c", "South", "Ash", 0.0, 0.0, False),
    ]
    assert run(keywords.keyword_supply_gap) == [
        ("", "weld", 1, 0, 1),
        ("North", "tile", 1, 0, 1),
        ("North", "weld", 1, 1, 0),
        ("South", "tile", 0, 1, -1),
    ]


def test_mutual_matches_exclude_demands_outside_top_ten(run):
    common_fields = {"end_time": datetime(1988, 1, 1), "lat": 1.0}
    demands = [{"id": f"d{n:02}", "lng": 1.0 + n, **common_fields} for n in range(11)]
    supplies = [{"id": "s", "lng": 1.0, **common_fields}]
    scores = [pytest.approx(0.2 + 0.3 / (1 + n * n)) for n in range(10)]
    expected = [
        (f"d{n:02}", "s", score, 1, score, n + 1) for n, score in enumerate(scores)
    ]
    assert (
        run(matching.mutual_matches, talent_demand=demands, talent_supply=supplies)
        == expected
    )


def test_late_reports_are_counted_by_event_date(run):
    def make_report(event_day: str, ingest_day: str, lat: float | None) -> dict:
        timestamps = {
            "createat": f"2024-05-{event_day} 08:00:00",
            "updateat": f"2024-05-{ingest_day} 09:00:00",
        }
        return {**timestamps, "lat": lat, "lon": 34.0}

    reports = [
        make_report("06", "06", 151.0),
        make_report("06", "08", 151.4),
        make_report("07", "07", 151.9),
    ]
    reports += [make_report("32", "07", 152.0), make_report("07", "07", None)]
    stops = [(1, "West,151,34"), (2, "East,152,34")]
    assert run(buses.bus_daily_label_load, bus_positions=reports, bus_sites=stops) == [
        ("2024-05-06", 1, 2, 1),
        ("2024-05-07", 2, 1, 0),
        ("unknown", 2, 1, 0),
    ]
