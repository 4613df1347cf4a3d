"""DuckDB SQL reference queries for the word counts."""

from kerbstream.plans.formats_sql import WORDS, pieces, trim_control_chars

WORD_COUNT_BATCH = f"""
WITH files AS (
    SELECT string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM documents),
lines AS (SELECT unnest(CASE WHEN lines[-1] = '' THEN lines[:-2] ELSE lines END) AS line FROM files)
SELECT word, count(*) AS n FROM (SELECT unnest({pieces("line")}) AS word FROM lines) GROUP BY word
"""

RUNNING_WORD_COUNT = f"""
SELECT seq, word_pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, word_pos) AS n FROM {WORDS}
"""

WORD_COUNT_CHANGELOG = f"""
WITH counts AS ({RUNNING_WORD_COUNT})
SELECT seq, word_pos, true AS is_add, word, n FROM counts
UNION ALL
SELECT seq, word_pos, false, word, n - 1 FROM counts WHERE n > 1
"""

RESTARTABLE_WORD_COUNT = (
    f"SELECT word, count(*) AS n FROM {WORDS} WHERE word <> 'asd' GROUP BY word"
)

TABLE_FUNCTION_WORD_COUNT = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split({trim_control_chars("line")}, ' ')) AS word FROM text_lines)
GROUP BY word
"""

TWO_FEED_WORD_COUNTS = f"""
SELECT CASE WHEN feed = 'a' THEN 'a' ELSE 'b' END AS side, word, count(*) AS n FROM {WORDS} GROUP BY ALL
"""
