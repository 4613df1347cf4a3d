"""DuckDB SQL reference queries for the window aggregations over the text feed."""

from kerbstream.plans.formats_sql import WORDS, epoch_ms, assign_windows

_NUMBERED_WORDS = (
    f"(SELECT *, row_number() OVER (ORDER BY seq, word_pos) AS word_no FROM {WORDS})"
)

# In UTF-16, code points U+E000 to U+FFFF sort after all those encoded as surrogate pairs.
_UTF16_ORDER = """[
    unicode(letter) + CASE WHEN unicode(letter) BETWEEN 57344 AND 65535 THEN 2000000 ELSE 0 END
    FOR letter IN regexp_extract_all(word, '(?s).')]"""


def _build_word_count_sql(size: int, slide: int) -> str:
    return f"""
    SELECT window_start_ms, window_end_ms, word, count(*) AS n
    FROM {assign_windows(WORDS, "arrived_ms", size, slide)}
    GROUP BY ALL
    """


WORD_TUMBLING_COUNT = _build_word_count_sql(5_000, 5_000)

WORD_SLIDING_COUNT = _build_word_count_sql(10_000, 5_000)

WORD_UNEVEN_SLIDING_COUNT = _build_word_count_sql(10_000, 3_000)

WINDOW_WORD_CONCAT = f"""
SELECT window_start_ms, window_end_ms, count(*) AS n_words, string_agg(word, ',' ORDER BY seq, word_pos) AS words
FROM {assign_windows(WORDS, "arrived_ms", 10_000)}
GROUP BY window_start_ms, window_end_ms
"""

WINDOW_LINE_CONCAT = f"""
SELECT window_start_ms, window_end_ms, count(*) AS n_lines, string_agg(line, '' ORDER BY seq) AS text
FROM {assign_windows("text_lines", epoch_ms("arrived_at"), 10_000)}
WHERE line IS NOT NULL
GROUP BY window_start_ms, window_end_ms
"""

FEED_SESSIONS = f"""
WITH gaps AS (
    SELECT {epoch_ms("arrived_at")} AS ms, ms - lag(ms) OVER (ORDER BY ms) AS gap_ms FROM text_lines)
SELECT min(ms) AS session_start_ms, max(ms) + 10000 AS session_end_ms, count(*) AS n_lines
FROM (SELECT ms, count(*) FILTER (gap_ms > 10000) OVER (ORDER BY ms) AS session FROM gaps)
GROUP BY session
"""

WORD_LAST_TEN_SUMS = f"""
SELECT word, row_number() OVER in_order AS occurrence_no, seq, word_pos,
    count(*) OVER (in_order ROWS 9 PRECEDING) AS window_sum
FROM {WORDS}
WINDOW in_order AS (PARTITION BY word ORDER BY seq, word_pos)
QUALIFY occurrence_no % 2 = 0
"""

FIVE_WORD_GROUPS = f"""
SELECT (word_no + 4) // 5 AS group_no, string_agg(word, ',' ORDER BY word_no) AS words, count(*) AS n_words
FROM {_NUMBERED_WORDS}
GROUP BY group_no
HAVING count(*) = 5
"""

SLIDING_GREATEST_WORD = f"""
SELECT word_no, arg_max(word, sort_key) OVER (ORDER BY word_no ROWS 4 PRECEDING) AS greatest_word
FROM (SELECT *, {_UTF16_ORDER} AS sort_key FROM {_NUMBERED_WORDS})
QUALIFY word_no % 2 = 0
"""
