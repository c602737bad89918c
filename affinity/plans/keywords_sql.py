"""DuckDB SQL equivalents of the location and keyword queries for demands and supplies."""

from affinity.plans.common_sql import parse_decimal_sql, tfidf

RECORDS = """
    SELECT 'demand' AS side, * FROM talent_demand UNION ALL SELECT 'supply', * FROM talent_supply"""


def finite_or_zero_sql(coordinate_col: str) -> str:
    """Build SQL that replaces a null or non-finite coordinate with 0."""
    return f"CASE WHEN isfinite({coordinate_col}) THEN {coordinate_col} ELSE 0 END"


def extract_keywords_sql(records_sql: str, text_col: str = "content") -> str:
    """Build SQL that extracts the top ten keywords by TF-IDF from each record's text."""
    return f"""
        SELECT side, id, term AS keyword, tf AS weight, tfidf,
               (row_number() OVER (PARTITION BY side, id ORDER BY round(tfidf, 9) DESC, term))::INT
                   AS keyword_rank
        FROM ({tfidf(records_sql, "side, id", text_col)}) QUALIFY keyword_rank <= 10"""


LOCATED_RECORDS = f"""
    SELECT side, id, province_name, city_name, y AS lat, x AS lng, y <> 0 AND x <> 0 AS located
    FROM (SELECT side, id, province_name, city_name, {finite_or_zero_sql("l.lat")} AS y, {finite_or_zero_sql("l.lng")} AS x
          FROM ({RECORDS}) LEFT JOIN provinces USING (province_code)
          LEFT JOIN cities USING (city_code)
          LEFT JOIN city_locations l ON province = province_name AND city = city_name)
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY y DESC, x DESC) = 1"""

DECLARED_KEYWORDS = f"""
    SELECT side, id, keyword, max_by(value, place) AS weight
    FROM (SELECT *, split_part(entry, ':', 1) AS keyword,
                 {parse_decimal_sql("split_part(entry, ':', 2)")} AS value
          FROM (SELECT side, id, unnest(string_split(words, ',')) AS entry,
                       generate_subscripts(string_split(words, ','), 1) AS place
                FROM ({RECORDS})))
    WHERE keyword <> '' AND value IS NOT NULL GROUP BY ALL"""

EXTRACTED_KEYWORDS = extract_keywords_sql(RECORDS)

SUPPLY_GAP = f"""
    SELECT coalesce(province_name, '') AS province_name, keyword,
           count(*) FILTER (side = 'demand') AS n_demands,
           count(*) FILTER (side = 'supply') AS n_supplies, n_demands - n_supplies AS gap
    FROM ({DECLARED_KEYWORDS}) JOIN ({RECORDS}) USING (side, id)
    LEFT JOIN provinces USING (province_code) GROUP BY 1, 2"""
