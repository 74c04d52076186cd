"""DuckDB reference queries for the ``baskets`` plans."""

from tillstream.plans import feeds_sql as feeds

_BASKETS_CTE = f"""{feeds.SOLD_ITEMS}, contents AS (
    SELECT DISTINCT invoice_number, item_code FROM sold_items
    WHERE invoice_number IS NOT NULL AND item_code IS NOT NULL
), total AS (SELECT count(DISTINCT invoice_number) AS n FROM contents)"""

# Each itemset tracks the baskets containing it and is extended with their later-sorting item codes.
FREQUENT_ITEM_SETS = f"""
WITH RECURSIVE {_BASKETS_CTE}, sets AS (
    SELECT []::VARCHAR[] AS item_codes, list(DISTINCT invoice_number) AS holders FROM contents
    UNION ALL
    SELECT list_append(item_codes, item_code), list(invoice_number)
    FROM (SELECT item_codes, unnest(holders) AS invoice_number FROM sets)
    JOIN contents USING (invoice_number)
    WHERE len(item_codes) = 0 OR item_code > item_codes[-1]
    GROUP BY item_codes, item_code HAVING count(*) >= greatest(3, (FROM total) / 500))
SELECT item_codes, len(item_codes)::INT AS set_size, len(holders) AS baskets,
    len(holders) / (FROM total) AS support
FROM sets WHERE len(item_codes) > 0"""

ITEM_PAIR_LIFT = f"""
WITH {_BASKETS_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY item_code) AS baskets FROM contents),
    pairs AS (
        SELECT x.item_code, y.item_code AS companion_code, x.baskets AS a, y.baskets AS b,
            count(*) AS together
        FROM counted x JOIN counted y USING (invoice_number) WHERE x.item_code != y.item_code
        GROUP BY ALL HAVING together >= 3)
SELECT item_code, (row_number() OVER (PARTITION BY item_code
        ORDER BY together / b DESC, together DESC, companion_code))::INT AS place,
    companion_code, together, together / a AS confidence, together * (FROM total) / (a * b) AS lift
FROM pairs QUALIFY place <= 5"""
