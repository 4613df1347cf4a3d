"""DuckDB reference queries for the data that the delivery jobs write to their sinks."""

from kerbstream.plans.formats_sql import WORDS

LINE_FILTER_AND_SUFFIX = """
SELECT seq, line || '-------' AS marked_line FROM text_lines WHERE NOT contains(line, 'abc')
"""

HOURLY_LINE_ARCHIVE = """
SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS hour_bucket, line
FROM text_lines
WHERE NOT contains(line, chr(10)) AND NOT contains(line, chr(13))
"""

WORD_COUNT_TABLE_UPSERT = f"SELECT word, count(*) AS n FROM {WORDS} GROUP BY word"

WORD_COUNT_TO_TOPIC = (
    f"SELECT word AS msg_key, n::VARCHAR AS msg_value FROM ({WORD_COUNT_TABLE_UPSERT})"
)

WORD_COUNT_KEY_VALUE_STORE = f"""
SELECT unnest(['hash', 'plain']) AS layout, word, n::VARCHAR AS stored_value FROM ({WORD_COUNT_TABLE_UPSERT})
"""
