"""DuckDB SQL equivalent of the query that parses labelled lines."""

from affinity.plans.common_sql import parse_decimal_sql

VALID_LINES = f"""
    SELECT line_no, category::INT AS label, body
    FROM (SELECT line_no, {parse_decimal_sql("split_part(line, ',', 1)")} AS category,
                 split_part(line, ',', 2) AS body
          FROM labelled_lines)
    WHERE category IN (0, 1) AND body <> ''"""
