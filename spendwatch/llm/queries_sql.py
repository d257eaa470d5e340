"""DuckDB reference queries for corpus jobs, covering the columns that SQL can express.

The queries favour readability over speed, and use none of the jobs' filters or hashes.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"

TEXTS_WITHOUT_REPEATED_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, list_distinct(regexp_extract_all(line, {_WORD})) AS words,
        row_number() OVER (ORDER BY doc_id, line_no) AS turn
    FROM (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INT AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
tokens AS MATERIALIZED (SELECT turn, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT x.turn, true AS goes
    FROM tokens x JOIN tokens y ON x.word = y.word AND y.turn < x.turn
    WHERE 5 * least(x.size, y.size) >= 4 * greatest(x.size, y.size)
    GROUP BY x.turn, y.turn, x.size, y.size
    HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL),
             left(any_value(documents.text), 0)) AS text,
    count(goes) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (turn)
GROUP BY doc_id
"""

QUALITY_MEASURES = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM (
        SELECT * FROM windows WHERE len(five) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    )) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
