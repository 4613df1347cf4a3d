"""DuckDB reference queries for the score jobs."""

from kerbstream.plans.formats_sql import parse_double, parse_int

VALID_SCORES = f"""(
    SELECT seq, line, {parse_int("f[1]")} AS person_id, f[2] AS person_name, {parse_double("f[3]")} AS score
    FROM (SELECT *, string_split(line, ' ') AS f FROM score_lines)
    WHERE person_id IS NOT NULL AND score IS NOT NULL)"""

PASSING_SCORES_STREAM = (
    f"SELECT * EXCLUDE (line) FROM {VALID_SCORES} WHERE person_id = 1 AND score > 60"
)

LIVE_ROW_COUNT = f"SELECT count(*) AS n_rows FROM {VALID_SCORES}"
