"""SQL statements (DuckDB dialect) for deliveries and for queries over decoded sheets."""

from .settlement_sql import LEDGER_CTES, _ledger_ctes

LEDGER_CSV_EXPORT = LEDGER_CTES + """
SELECT machine_code, location, strftime(day, '%d-%m-%Y') AS day_text, earned, day_name,
       day_status, machine_status, payable
FROM ledger
"""

# Sheet lines tokenized with a CSV field pattern; header names pick the columns.
SHEET_ROWS_CTE = r"""
sheet_lines AS (
  SELECT file_name, string_split_regex(sheet_text, '\r?\n') AS lines FROM export_sheets
),
numbered AS (
  SELECT file_name, lines[1] AS header_line, unnest(lines) AS line,
         unnest(generate_series(1, len(lines))) AS line_no
  FROM sheet_lines
),
tok AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-1], '""', '"') ELSE x END) AS header,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-1], '""', '"') ELSE x END) AS f
  FROM numbered WHERE line_no > 1 AND trim(line) <> ''
),
named AS (
  SELECT file_name, line_no, len(f) AS n_fields,
         nullif(f[list_position(header, 'م')], '') AS row_no_t,
         nullif(f[list_position(header, 'الموقع')], '') AS location,
         nullif(f[list_position(header, 'كود الماكينة')], '') AS code_t,
         nullif(f[list_position(header, 'نوع الوثيقة')], '') AS doc_type,
         nullif(f[list_position(header, 'رقم الوثيقة')], '') AS doc_number,
         nullif(f[list_position(header, 'صاحب الوثيقة')], '') AS doc_owner,
         nullif(f[list_position(header, 'تاريخ الاصدار')], '') AS issued_t,
         nullif(f[list_position(header, 'مقدم الطلب')], '') AS applicant,
         nullif(f[list_position(header, 'صلة القرابة')], '') AS kinship,
         nullif(f[list_position(header, 'حالة الطباعة')], '') AS print_status
  FROM tok
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(row_no_t), '[0-9]+(\.0+)?')
              THEN CAST(regexp_extract(trim(row_no_t), '^([0-9]+)', 1) AS BIGINT) END AS row_no,
         CASE WHEN regexp_full_match(trim(code_t), '[0-9]+(\.0+)?')
              THEN CAST(regexp_extract(trim(code_t), '^([0-9]+)', 1) AS BIGINT) END AS machine_code,
         CASE WHEN regexp_full_match(trim(issued_t), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(trim(issued_t), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(issued_t), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(trim(issued_t), '%d/%m/%Y %H:%M') END AS issued_at
  FROM named
),
sheet_rows AS (
  SELECT file_name, row_no, location, machine_code, doc_type, doc_number, doc_owner,
         CAST(issued_at AS TIMESTAMP) AS issued_at, applicant, kinship, print_status
  FROM typed
  WHERE n_fields = 10 AND machine_code IS NOT NULL AND issued_at IS NOT NULL
)"""

INGEST_EXPORT_SHEETS = "WITH " + SHEET_ROWS_CTE + "\nSELECT * FROM sheet_rows"

UNION_EXPORTS = "WITH " + SHEET_ROWS_CTE + """
SELECT row_no, location, machine_code, doc_type, doc_number, doc_owner, issued_at, applicant,
       kinship, print_status, export_file, exported_at FROM prints
UNION ALL
SELECT row_no, location, machine_code, doc_type, doc_number, doc_owner, issued_at, applicant,
       kinship, print_status, file_name, CAST(NULL AS TIMESTAMP) FROM sheet_rows
"""

COMBINED_SETTLEMENT_LEDGER = _ledger_ctes(
    docs_cte=SHEET_ROWS_CTE + """,
all_rows AS (
  SELECT location, machine_code, doc_type, issued_at, print_status FROM prints
  UNION ALL
  SELECT location, machine_code, doc_type, issued_at, print_status FROM sheet_rows
),
clean AS (
  SELECT location, machine_code, doc_type, issued_at, CAST(issued_at AS DATE) AS day
  FROM all_rows
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
)"""
) + """
SELECT machine_code, location, day, earned, day_name, day_status, machine_status, payable FROM ledger
"""
