"""DuckDB SQL fragments that mirror how the jobs read the feeds. The session time zone must be UTC."""


def pieces(expr: str, separator: str = " ") -> str:
    """Return SQL that splits ``expr`` on ``separator``, dropping trailing empty tokens."""
    return f"""CASE WHEN {expr} <> '' AND rtrim({expr}, '{separator}') = '' THEN []
        ELSE string_split(rtrim({expr}, '{separator}'), '{separator}') END"""


def floor_to(expr: str, step: int) -> str:
    return f"({expr} - (({expr} % {step}) + {step}) % {step})"


def epoch_ms(expr: str) -> str:
    return f"({floor_to(f'epoch_us({expr})', 1000)} // 1000)"


def number(expr: str, pattern: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_int(expr: str) -> str:
    return number(expr, "[+-]?[0-9]{1,9}", "INTEGER")


def parse_double(expr: str) -> str:
    return number(expr, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")


def parse_utc_timestamp(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def strip_quotes(expr: str) -> str:
    return f"replace({expr}, '''', '')"


def trim_control_chars(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def passes(*required_cols: str) -> str:
    """Return a subquery of passes with non-null ``required_cols``, adding ``arrived_ms`` and ``event_ms``."""
    return f"""(
        SELECT *, {epoch_ms("arrived_at")} AS arrived_ms, {epoch_ms("event_time")} AS event_ms
        FROM traffic_passes WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ("seq", *required_cols))})"""


def assign_windows(
    relation: str, time_ms: str, size_ms: int, slide_ms: int | None = None
) -> str:
    """Return a subquery that explodes each row into one row per window containing it."""
    slide_ms = slide_ms or size_ms
    return f"""(
        SELECT *, window_start_ms + {size_ms} AS window_end_ms
        FROM (
            SELECT *, unnest(range({floor_to(time_ms, slide_ms)}, {time_ms} - {size_ms}, -{slide_ms})) AS window_start_ms
            FROM {relation}))"""


def with_watermark(relation: str, time_ms: str, delay_ms: int) -> str:
    return f"""(
        SELECT *, max({time_ms}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {delay_ms} AS watermark_ms
        FROM {relation})"""


def decode_topic_records(topic: str) -> str:
    """Return a subquery of a topic's records, including duplicates, with valid UTF-8 values decoded as ``text``."""
    return f"(SELECT *, try(decode(msg_value)) AS text FROM topic_records WHERE topic = '{topic}')"


WINDOW_IS_OPEN = "coalesce(watermark_ms < window_end_ms - 1, true)"

WORDS = f"""(
    SELECT seq, feed, {epoch_ms("arrived_at")} AS arrived_ms,
        (generate_subscripts(pieces, 1) - 1)::INTEGER AS word_pos, unnest(pieces) AS word
    FROM (SELECT *, {pieces("line")} AS pieces FROM text_lines))"""

LATEST_CITY_ENTRIES = """(
    SELECT * FROM city_snapshots
    WHERE loaded_at = (SELECT max(loaded_at) FROM city_snapshots) AND city IS NOT NULL)"""

CITIES = f"(SELECT monitor_id, arg_max(city, seq) AS city FROM {LATEST_CITY_ENTRIES} GROUP BY monitor_id)"
