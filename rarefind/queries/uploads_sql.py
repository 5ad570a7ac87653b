"""DuckDB SQL equivalents of the upload queries."""

from rarefind.functions.csv_fields import NULL_VALUES
from rarefind.queries.inputs import UPLOAD_COLUMNS
from rarefind.queries.inputs_sql import (
    NEGATIVE_LABELS,
    POSITIVE_LABELS,
    normalize_label_sql,
)

_CSV_PARSING_CTES = rf"""
WITH split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]
               AS fields
    FROM csv_lines WHERE line_text <> ''),
headers AS (SELECT file_id, fields AS header FROM split WHERE is_header),
records AS (SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header),
header_columns AS (
    SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM headers),
cells AS (
    SELECT file_id, line_no, column_no, column_name,
           CASE WHEN fields[column_no] NOT IN {NULL_VALUES} THEN fields[column_no] END
               AS as_string,
           CASE lower(as_string) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
           CASE WHEN regexp_full_match(as_string, ' *[+-]?\d+ *')
                THEN try_cast(as_string AS BIGINT) END AS as_bigint,
           CASE WHEN regexp_full_match(as_string, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(as_string AS DOUBLE) END AS as_double
    FROM records JOIN header_columns USING (file_id)),
targets AS (
    SELECT file_id, len(fields) > len(header) AS is_too_wide,
           {normalize_label_sql("fields[list_position(header, 'Class')]")} AS target
    FROM records),
verdicts AS (
    SELECT file_id, count(is_too_wide) AS n_records, count(*) FILTER (is_too_wide) AS n_too_wide,
           CASE WHEN 'Class' IN header THEN count(*) FILTER (target IN {POSITIVE_LABELS}) END
               AS n_positive,
           CASE WHEN 'Class' IN header THEN count(*) FILTER (target IN {NEGATIVE_LABELS}) END
               AS n_negative,
           n_records - n_positive - n_negative AS n_bad,
           CASE WHEN n_too_wide > 0 THEN 'too_wide' WHEN n_bad IS NULL THEN 'no_target'
                WHEN n_bad > 0 THEN 'bad_target' ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT file_id FROM csv_lines)
    LEFT JOIN headers USING (file_id) LEFT JOIN targets USING (file_id)
    GROUP BY file_id, header)"""

_TYPED_COLUMNS = ", ".join(
    f"max(as_{column.type_name}) FILTER (column_name = '{column.header}') AS {column.name}"
    for column in UPLOAD_COLUMNS
)

CSV_INGEST = f"""{_CSV_PARSING_CTES}
SELECT * EXCLUDE (file_id, line_no), ({normalize_label_sql("class_text")} IN {POSITIVE_LABELS})::INT AS label,
       count(*) AS copies
FROM (
    SELECT file_id, line_no, {_TYPED_COLUMNS}
    FROM cells JOIN verdicts USING (file_id) WHERE status = 'accepted' GROUP BY ALL)
GROUP BY ALL"""

CSV_SCHEMA_INFERENCE = f"""{_CSV_PARSING_CTES}
SELECT file_id, column_no, column_name, count(as_string) AS n_values,
       count(line_no) - n_values AS n_missing,
       CASE n_values WHEN 0 THEN 'double' WHEN count(as_boolean) THEN 'boolean'
            WHEN count(as_bigint) THEN 'bigint' WHEN count(as_double) THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN column_name = 'Class' THEN 'target'
            WHEN inferred_type = 'string' THEN 'categorical' ELSE 'numeric' END AS column_role
FROM header_columns LEFT JOIN cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name"""

CSV_TARGET_VALIDATION = f"{_CSV_PARSING_CTES} SELECT * FROM verdicts"
