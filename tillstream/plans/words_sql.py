"""DuckDB reference queries for the expected results of the ``words`` plans."""

from tillstream.plans import feeds_sql as feeds

_WORDS_CTE = f"""words AS (
    SELECT {feeds.utc("received_at")}::DATE AS word_date,
        unnest(string_split(line_text, ' ')) AS word
    FROM text_lines)"""

WORD_COUNT_STREAM = (
    f"WITH {_WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"
)

TRENDING_WORDS = f"""
WITH {_WORDS_CTE},
    daily AS (SELECT word_date, word, count(*) AS n FROM words WHERE word != '' GROUP BY ALL),
    compared AS (
        SELECT d.word_date, d.word, d.n AS occurrences, coalesce(y.n, 0) AS previous,
            occurrences - previous AS rise
        FROM daily d LEFT JOIN daily y ON d.word = y.word AND d.word_date = y.word_date + 1)
SELECT word_date,
    (row_number() OVER (PARTITION BY word_date ORDER BY rise DESC, word))::INT AS place,
    word, occurrences, previous, rise
FROM compared WHERE rise > 0 QUALIFY place <= 20"""
