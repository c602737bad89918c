"""DuckDB SQL equivalents of the bus queries."""

from affinity.plans.common_sql import parse_decimal_sql

HAS_VALID_COORDINATES = "coalesce(isfinite(lat) AND isfinite(lon), false)"

_SITES = f"""
    FROM (SELECT line_no AS site_no, split_part(line, ',', 1) AS site_name,
                 {parse_decimal_sql("split_part(line, ',', 2)")} AS lat,
                 {parse_decimal_sql("split_part(line, ',', 3)")} AS lon
          FROM bus_sites)
    WHERE lat IS NOT NULL AND lon IS NOT NULL"""
_INLIER_POSITIONS = f"FROM bus_positions WHERE {HAS_VALID_COORDINATES} AND lon < 34.35"


def day(timestamp_col: str) -> str:
    """Build SQL that extracts the date from a timestamp string, or 'unknown' if it is invalid."""
    timestamp_format = "'%Y-%m-%d %H:%M:%S'"
    return f"""CASE WHEN strftime(try_strptime({timestamp_col}, {timestamp_format}), {timestamp_format}) = {timestamp_col}
                    THEN {timestamp_col}[:10] ELSE 'unknown' END"""


def _nearest_site_sql(positions_sql: str, centres_sql: str) -> str:
    return f"""
        SELECT p.*, best.site_no, best.sq_distance FROM ({positions_sql}) p
        JOIN (SELECT a.lat, a.lon,
                     min({{'sq_distance': (a.lat - c.lat) * (a.lat - c.lat)
                                        + (a.lon - c.lon) * (a.lon - c.lon),
                           'site_no': site_no}}) AS best
              FROM (SELECT DISTINCT lat, lon FROM ({positions_sql})) a, ({centres_sql}) c GROUP BY ALL)
        USING (lat, lon)"""


def _update_centres_cte(iteration: int) -> str:
    return f"""
        centres{iteration + 1} AS MATERIALIZED (
            SELECT site_no, coalesce(avg(p.lat), c.lat) AS lat, coalesce(avg(p.lon), c.lon) AS lon
            FROM centres{iteration} c
            LEFT JOIN ({_nearest_site_sql(_INLIER_POSITIONS, f"FROM centres{iteration}")}) p USING (site_no)
            GROUP BY site_no, c.lat, c.lon)"""


_LABELLED_POSITIONS = _nearest_site_sql(
    f"FROM bus_positions WHERE {HAS_VALID_COORDINATES}", _SITES
)

OUTLIER_COUNTS = f"""
    SELECT coalesce(code, '') AS code, count(*) AS n_rows,
           count(*) FILTER (NOT {HAS_VALID_COORDINATES}) AS n_unusable,
           count(*) FILTER ({HAS_VALID_COORDINATES} AND lon < 34.30) AS n_kept,
           count(*) FILTER ({HAS_VALID_COORDINATES} AND lon >= 34.30 AND lon < 34.35) AS n_between,
           count(*) FILTER ({HAS_VALID_COORDINATES} AND lon >= 34.35) AS n_outliers,
           count(*) FILTER (lat = 0 AND lon = 0) AS n_zero
    FROM bus_positions GROUP BY 1"""

NEAREST_SITES = f"""
    SELECT bus_id, createat, p.lat, p.lon, site_no, site_name, sq_distance
    FROM ({_LABELLED_POSITIONS}) p JOIN ({_SITES}) USING (site_no)"""

SITE_SIZES = f"""
    SELECT site_no, site_name, count(sq_distance) AS n_points, count(DISTINCT bus_id) AS n_buses,
           coalesce(sum(sq_distance), 0) AS cost
    FROM ({_SITES}) LEFT JOIN ({_nearest_site_sql(_INLIER_POSITIONS, _SITES)}) USING (site_no) GROUP BY ALL"""

REFINED_CENTRES = f"""
    WITH centres0 AS (SELECT row_number() OVER (ORDER BY line) - 1 AS site_no, lat, lon
                      FROM ({_SITES}) sites(line) ORDER BY line LIMIT 28),
    {", ".join(_update_centres_cte(iteration) for iteration in range(10))}
    SELECT site_no::INT AS classification, c.lat AS centre_lat, c.lon AS centre_lon,
           count(sq_distance) AS n_points, coalesce(sum(sq_distance), 0) AS cost
    FROM centres10 c LEFT JOIN ({_nearest_site_sql(_INLIER_POSITIONS, "FROM centres10")}) USING (site_no)
    GROUP BY ALL"""

DAILY_SITE_COUNTS = f"""
    SELECT report_day, site_no, count(*) AS n_points,
           count(*) FILTER ('unknown' NOT IN (report_day, load_day) AND load_day > report_day)
               AS n_late
    FROM (SELECT site_no, {day("createat")} AS report_day, {day("updateat")} AS load_day
          FROM ({_LABELLED_POSITIONS}))
    GROUP BY ALL"""

HOURLY_SITE_COUNTS = f"""
    SELECT site_no, createat[:13] AS report_hour, count(*) AS n_points,
           max(createat) AS last_createat
    FROM ({_nearest_site_sql(f"SELECT DISTINCT * {_INLIER_POSITIONS}", _SITES)})
    WHERE {day("createat")} <> 'unknown' GROUP BY ALL"""
