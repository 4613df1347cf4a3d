"""DuckDB reference queries for the car profile jobs."""

from kerbstream.plans.formats_sql import pieces

_IS_SEEN = "row_key IN (SELECT car_id FROM traffic_passes)"

WIDE_CELL_UPSERT = """
SELECT row_key, col_family, qualifier, cell_ts, cell_value
FROM wide_cells
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY cell_ts DESC) = 1
"""

WIDE_ROW_VALUES = f"""
SELECT row_key, col_family, qualifier, (generate_subscripts(pieces, 1) - 1)::INTEGER AS piece_pos,
    unnest(pieces) AS piece
FROM (SELECT *, {pieces("cell_value", "|")} AS pieces FROM ({WIDE_CELL_UPSERT}))
WHERE cell_value <> '' AND {_IS_SEEN}
"""

WIDE_ROW_QUALIFIERS = f"""
SELECT *, (row_number() OVER (PARTITION BY row_key ORDER BY col_family, qualifier) - 1)::INTEGER AS name_pos
FROM (SELECT DISTINCT row_key, col_family, qualifier FROM wide_cells WHERE qualifier <> '' AND {_IS_SEEN})
"""
