"""DuckDB SQL equivalents of the basket queries (minimum support 0.01, minimum confidence 0.5)."""

_ITEMSET_CTES = """
    RECURSIVE goods AS (
        SELECT DISTINCT * FROM (SELECT line_no, unnest(string_split(line, ' ')) AS good
                                FROM basket_lines) WHERE good <> ''),
    held(line_no, items) AS (
        SELECT line_no, [good] FROM goods
        QUALIFY 100 * count(*) OVER (PARTITION BY good) >= (SELECT count(*) FROM basket_lines)
        UNION ALL
        SELECT line_no, list_append(items, good) FROM held JOIN goods USING (line_no)
        WHERE good > items[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY items, good)
                >= (SELECT count(*) FROM basket_lines)),
    sets AS (SELECT items, count(*) AS freq FROM held GROUP BY ALL),
    rules AS (
        SELECT a.items, consequent, whole.freq, whole.freq / a.freq AS confidence,
               confidence / (c.freq / (SELECT count(*) FROM basket_lines)) AS lift
        FROM (SELECT freq, consequent, list_filter(items, lambda x: x <> consequent) AS rest
              FROM (SELECT *, unnest(items) AS consequent FROM sets)) whole
        JOIN sets a ON a.items = rest JOIN sets c ON c.items = [consequent]
        WHERE 2 * whole.freq >= a.freq)"""

FREQUENT_ITEMSETS = f"""
    WITH {_ITEMSET_CTES}
    SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS n_goods, freq FROM sets"""

EXACT_SUPPORTS = f"""
    SELECT itemset, n_goods, freq / (SELECT count(*) FROM basket_lines) AS support
    FROM ({FREQUENT_ITEMSETS})"""

RULES = f"""
    WITH {_ITEMSET_CTES}
    SELECT array_to_string(items, ' ') AS antecedent, consequent, freq, confidence, lift,
           count(*) OVER () AS n_rules
    FROM rules"""

SUGGESTIONS = f"""
    WITH {_ITEMSET_CTES}
    SELECT line_no, good AS suggested, max(confidence) AS confidence, count(*) AS n_rules
    FROM (SELECT line_no, consequent AS good, confidence FROM held JOIN rules USING (items))
    ANTI JOIN goods USING (line_no, good) GROUP BY ALL"""

BEST_SUGGESTION = f"""
    SELECT line_no, (count(suggested) OVER (PARTITION BY line_no))::INT AS n_suggestions,
           suggested, confidence
    FROM basket_lines LEFT JOIN ({SUGGESTIONS}) USING (line_no)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY confidence DESC, suggested) = 1"""

_TRAIN_FILTER = "(line_no % 10 + 10) % 10 < 7"

RULE_HOLDOUT_METRICS = f"""
    WITH {_ITEMSET_CTES.replace("basket_lines", f"(FROM basket_lines WHERE {_TRAIN_FILTER})")},
    others AS (SELECT string_split(line, ' ') AS basket FROM basket_lines WHERE NOT {_TRAIN_FILTER})
    SELECT array_to_string(items, ' ') AS antecedent, consequent, confidence AS train_confidence,
           count(*) FILTER (basket @> items) AS n_applicable,
           count(*) FILTER (basket @> items AND consequent IN basket) AS n_confirmed,
           n_confirmed / nullif(n_applicable, 0) AS test_confidence,
           test_confidence / nullif(avg((consequent IN basket)::INT), 0) AS test_lift,
           coalesce(test_confidence >= 0.5, false) AS holds
    FROM rules LEFT JOIN others ON true GROUP BY items, consequent, confidence"""
