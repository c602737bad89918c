"""Shared DuckDB SQL fragments."""

DECIMAL_PATTERN = "'-?[0-9]+([.][0-9]+)?'"


def parse_decimal_sql(text_expr: str) -> str:
    """Build SQL that trims spaces and parses a decimal string, returning null if it is invalid."""
    trimmed = f"trim({text_expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, {DECIMAL_PATTERN}) THEN {trimmed}::DOUBLE END"


def term_counts_sql(documents_sql: str, key_cols: str, text_col: str) -> str:
    """Build SQL that tokenizes each document and returns ``key_cols``, ``term`` and ``tf``."""
    return rf"""
        SELECT {key_cols}, term, count(*) AS tf
        FROM (SELECT {key_cols}, unnest(regexp_split_to_array(lower({text_col}), '[\x09-\x0D ]')) AS term
              FROM ({documents_sql}))
        WHERE term <> '' GROUP BY ALL"""


def tfidf(documents_sql: str, key_cols: str, text_col: str) -> str:
    """Build SQL that adds document frequency (``df``) and ``tfidf`` to the term counts."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY term) AS df,
               tf * ln(((SELECT count(*) FROM ({documents_sql})) + 1) / (df + 1)) AS tfidf
        FROM ({term_counts_sql(documents_sql, key_cols, text_col)})"""
