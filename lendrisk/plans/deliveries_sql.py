"""DuckDB reference queries for ``deliveries``."""

from lendrisk.schemas import RAW, RAW_HEADERS, RECORD

_RENAMES = " ".join(
    f"WHEN '{raw_name}' THEN '{name}'" for raw_name, name in RAW_HEADERS.items()
)
_TYPES = ", ".join(
    f"('{field.name}', '{field.dataType.simpleString()}')" for field in RAW
)
_TYPED_VALUES = ", ".join(
    f"max(cell) FILTER (column_name = '{field.name}')::{field.dataType.simpleString()} AS {field.name}"
    for field in RECORD
)

_VALIDATION_CTES = rf"""
WITH types(column_name, type) AS (VALUES {_TYPES}),
lines AS (
    SELECT *, list_transform(string_split(regexp_replace(line_text, '\r$', ''), ','), lambda f: trim(f, ' ')) AS fields
    FROM intake_lines
),
cells AS (SELECT file_id, line_no, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell FROM lines),
headers AS (
    SELECT file_id, field_no::INT AS field_no, cell AS raw_name,
        if(field_no = 1, 'id', CASE cell {_RENAMES} ELSE replace(lower(cell), '-', '_') END) AS column_name
    FROM cells WHERE line_no = 1
),
numbers AS (
    SELECT *, regexp_full_match(cell, if(type = 'int', '-?[0-9]{{1,9}}',
        '-?[0-9]{{1,18}}(\.[0-9]+)?([eE][-+]?[0-9]{{1,2}})?')) AS well_formed
    FROM cells
    JOIN (SELECT file_id, column_name, min(field_no) AS field_no FROM headers GROUP BY ALL) USING (file_id, field_no)
    JOIN types USING (column_name)
    WHERE column_name <> 'id' AND cell NOT IN ('', 'NA')
),
judged AS (
    SELECT *, CASE WHEN width IS NULL THEN 'no_header' WHEN width <> len(fields) THEN 'field_count'
                   WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
                   WHEN faulty IS NOT NULL THEN 'bad_number' END AS reason
    FROM lines
    LEFT JOIN (SELECT file_id, count(*) AS width FROM headers GROUP BY ALL) USING (file_id)
    LEFT JOIN (
        SELECT file_id, line_no, arg_min(column_name, field_no) AS faulty
        FROM numbers WHERE NOT well_formed GROUP BY ALL
    ) USING (file_id, line_no)
    WHERE line_no <> 1 AND line_text NOT IN ('', chr(13))
)"""

HEADER_FIELDS = f"{_VALIDATION_CTES} SELECT *, column_name IN (SELECT column_name FROM types) AS is_known FROM headers"

TYPED_LINES = f"""{_VALIDATION_CTES}
SELECT file_id, line_no, source_flag, min(fields[1])::BIGINT AS id, {_TYPED_VALUES}
FROM judged LEFT JOIN numbers USING (file_id, line_no)
WHERE reason IS NULL GROUP BY file_id, line_no, source_flag"""

BAD_LINES = f"""{_VALIDATION_CTES}
SELECT file_id, line_no, line_text, reason, if(reason = 'bad_number', faulty, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL"""
