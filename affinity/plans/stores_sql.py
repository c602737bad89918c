"""DuckDB SQL equivalents of the keyed store queries."""


def _current_cells_sql(writes_sql: str) -> str:
    return f"""
        SELECT store_name, row_key, col_family, qualifier, cell_ms, cell_value
        FROM ({writes_sql}) put
        WHERE kind = 'put' AND col_family IS NOT NULL AND qualifier IS NOT NULL
          AND NOT EXISTS (
              SELECT 1 FROM ({writes_sql}) d
              WHERE d.kind = 'delete' AND d.store_name = put.store_name
                AND d.row_key = put.row_key AND d.cell_ms >= put.cell_ms)
        QUALIFY row_number() OVER (PARTITION BY store_name, row_key, col_family, qualifier
                                   ORDER BY cell_ms DESC, write_no DESC) = 1"""


def cell(family: str, qualifier: str) -> str:
    """Return a SQL aggregate that extracts one cell's value from a row's cells."""
    return f"max(cell_value) FILTER (col_family = '{family}' AND qualifier = '{qualifier}')"


CURRENT_CELLS = _current_cells_sql("FROM keyed_cells")

REQUESTED_ROWS = f"""
    FROM ({CURRENT_CELLS})
    WHERE store_name = 'user_movies' AND row_key = 'guest'
       OR store_name = 'account' AND row_key IN ('1', '2', '4', '7')"""

KEY_RANGE = f"""
    FROM ({CURRENT_CELLS}) WHERE store_name = 'user_movies' AND row_key >= '2' AND row_key < '5'"""

STORE_COUNTS = f"""
    WITH live AS (SELECT store_name, row_key, count(*) AS n FROM ({CURRENT_CELLS}) GROUP BY ALL),
    keys AS (SELECT store_name, row_key, bool_or(kind = 'delete') AS deleted,
                    count(DISTINCT write_no) AS writes
             FROM keyed_cells GROUP BY ALL)
    SELECT store_name, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_cells,
           count(*) FILTER (deleted AND n IS NULL) AS n_deleted_rows,
           sum(writes)::BIGINT AS n_writes
    FROM keys LEFT JOIN live USING (store_name, row_key) GROUP BY ALL"""

MERGE_OUTCOMES = f"""
    SELECT store_name, row_key, col_family, qualifier,
           a.cell_value AS old_value, b.cell_value AS new_value,
           CASE WHEN a.cell_ms IS NULL THEN 'inserted' WHEN b.cell_ms IS NULL THEN 'deleted'
                WHEN a.cell_value IS DISTINCT FROM b.cell_value THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM ({_current_cells_sql("FROM keyed_cells WHERE cell_ms < 1717200000000")}) a
    FULL JOIN ({CURRENT_CELLS}) b USING (store_name, row_key, col_family, qualifier)"""

FAMILY_SUMMARY = f"""
    SELECT store_name, col_family, count(DISTINCT row_key) AS n_rows,
           count(DISTINCT qualifier) AS n_qualifiers, count(*) AS n_cells, max(cell_ms) AS latest_ms
    FROM ({CURRENT_CELLS}) WHERE store_name IN ('movies', 'user_movies', 'account') GROUP BY ALL"""

AGE = f"""CASE WHEN regexp_full_match({cell("cf", "age")}, '-?[0-9]+')
               THEN try_cast({cell("cf", "age")} AS INT) END"""

ACCOUNTS = f"""
    SELECT row_key, {cell("cf", "name")} AS account_name, {AGE} AS age,
           coalesce({cell("info", "customer_id")}, 'null') || ',' ||
           coalesce({cell("info", "create_id")}, 'null') AS customer_pair,
           count(*) OVER () AS n_accounts
    FROM ({CURRENT_CELLS}) WHERE store_name = 'account' GROUP BY row_key"""

ACCOUNT_CELLS_WITHOUT_MINORS = f"""
    SELECT * EXCLUDE (store_name) FROM ({CURRENT_CELLS})
    WHERE store_name = 'account'
      AND row_key NOT IN (SELECT row_key FROM ({ACCOUNTS}) WHERE age < 18)"""
