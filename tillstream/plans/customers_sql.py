"""DuckDB reference queries for the ``customers`` plans that do not require model fitting."""

CARD_HOUSEHOLDS = """
WITH RECURSIVE uses AS (
    SELECT customer_card_no AS card, unnest(delivery_address) FROM invoices WHERE card != ''
), marks AS (
    FROM (SELECT card, [contact_number] AS mark FROM uses WHERE contact_number != ''
          UNION
          SELECT card, [address_line, pin_code] FROM uses
          WHERE address_line != '' AND pin_code != '')
    QUALIFY count(*) OVER (PARTITION BY mark) <= 20
), reach AS (
    SELECT card, card AS relative FROM uses
    UNION
    SELECT reach.card, b.card FROM reach
    JOIN marks a ON relative = a.card JOIN marks b USING (mark))
SELECT card AS customer_card_no, min(relative) AS household, count(*) AS household_size
FROM reach GROUP BY card"""
