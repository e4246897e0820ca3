"""SQL statements (DuckDB dialect) stating what the settlement queries return.

Each constant is a complete query over views named like the input tables. Tests run
them in DuckDB and compare with the Spark plans; they are specifications, not the
production path.
"""

# Documents kept for settlement.
CLEAN_PRINTS_CTE = """
clean AS (
  SELECT row_no, location, machine_code, doc_type, issued_at,
         CAST(issued_at AS DATE) AS day, print_status, export_file
  FROM prints
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL
    AND machine_code <> 9999
)"""

# Every registry entry of every snapshot, dates parsed day first.
REGISTRY_FLAT_CTE = """
reg_json AS (
  SELECT doc_id, fetched_at,
         json_transform(body, '"MAP(VARCHAR, MAP(VARCHAR, STRUCT(code BIGINT, name VARCHAR, DeployDate VARCHAR, RemoveDate VARCHAR, Status VARCHAR)))"') AS j
  FROM registry_docs
),
reg_fam AS (
  SELECT doc_id, fetched_at, unnest(map_keys(j)) AS family, unnest(map_values(j)) AS locs FROM reg_json
),
reg_entry AS (
  SELECT doc_id, fetched_at, family, unnest(map_keys(locs)) AS location, unnest(map_values(locs)) AS r FROM reg_fam
),
reg_flat AS (
  SELECT doc_id, fetched_at, family, location, r.code AS machine_code, r.name AS name,
         CAST(strptime(nullif(r.DeployDate, ''), '%d-%m-%Y') AS DATE) AS deploy_date,
         CAST(strptime(nullif(r.RemoveDate, ''), '%d-%m-%Y') AS DATE) AS remove_date,
         r.Status AS status
  FROM reg_entry
),
reg_current AS (
  SELECT family, location,
         arg_max(machine_code, (fetched_at, doc_id)) AS machine_code,
         arg_max(name, (fetched_at, doc_id)) AS name,
         arg_max(deploy_date, (fetched_at, doc_id)) AS deploy_date,
         arg_max(remove_date, (fetched_at, doc_id)) AS remove_date,
         arg_max(status, (fetched_at, doc_id)) AS status,
         max(fetched_at) AS fetched_at
  FROM reg_flat GROUP BY family, location
)"""


def _ledger_ctes(docs_cte: str = CLEAN_PRINTS_CTE, forms: str = "forms_reg AS (SELECT location, deploy_date, remove_date FROM reg_current WHERE family = 'forms')") -> str:
    return f"""
WITH {docs_cte},
{REGISTRY_FLAT_CTE},
{forms},
daily AS (
  SELECT c.machine_code, c.location, c.day, count(*) AS documents,
         CAST(coalesce(sum(r.rate), 0) AS DECIMAL(18,2)) AS earned,
         count(*) FILTER (WHERE c.doc_type = 'form_50') AS n_form_50,
         count(*) FILTER (WHERE c.doc_type = 'form_125') AS n_form_125,
         count(*) FILTER (WHERE c.doc_type = 'form_175') AS n_form_175
  FROM clean c LEFT JOIN rate_card r ON c.doc_type = r.doc_type
  GROUP BY c.machine_code, c.location, c.day
),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
machines AS (SELECT DISTINCT machine_code, location FROM daily),
cal AS (
  SELECT d.day, strftime(d.day, '%A') AS day_name,
         CASE WHEN dayofweek(d.day) = 5 THEN 'weekly_off'
              WHEN d.day IN (SELECT day FROM holidays) THEN 'holiday'
              ELSE 'working' END AS day_status
  FROM days d
),
grid AS (
  SELECT m.machine_code, m.location, c.day, c.day_name, c.day_status,
         coalesce(d.documents, 0) AS documents,
         coalesce(d.earned, CAST(0 AS DECIMAL(18,2))) AS earned,
         coalesce(d.n_form_50, 0) AS n_form_50, coalesce(d.n_form_125, 0) AS n_form_125,
         coalesce(d.n_form_175, 0) AS n_form_175,
         d.machine_code IS NULL AS is_gap,
         CASE WHEN f.location IS NULL THEN NULL
              WHEN f.deploy_date IS NULL THEN 'inactive'
              WHEN f.deploy_date <= c.day AND (f.remove_date IS NULL OR c.day <= f.remove_date) THEN 'active'
              ELSE 'inactive' END AS machine_status
  FROM machines m CROSS JOIN cal c
  LEFT JOIN daily d ON d.machine_code = m.machine_code AND d.location = m.location AND d.day = c.day
  LEFT JOIN forms_reg f ON f.location = m.location
),
ledger AS (
  SELECT machine_code, location, day, earned, day_name, day_status, machine_status,
         CAST(CASE WHEN machine_status = 'inactive' THEN 0
                   WHEN day_status = 'working' AND earned <= 400 THEN 400
                   ELSE earned END AS DECIMAL(18,2)) AS payable,
         documents, n_form_50, n_form_125, n_form_175, is_gap
  FROM grid
)"""


LEDGER_CTES = _ledger_ctes()

SETTLEMENT_LEDGER = LEDGER_CTES + """
SELECT machine_code, location, day, earned, day_name, day_status, machine_status, payable FROM ledger
"""

SETTLEMENT_REPORT = LEDGER_CTES + """,
rates AS (
  SELECT max(rate) FILTER (WHERE doc_type = 'form_50') AS r50,
         max(rate) FILTER (WHERE doc_type = 'form_125') AS r125,
         max(rate) FILTER (WHERE doc_type = 'form_175') AS r175
  FROM rate_card
),
wide AS (
  SELECT l.*, CAST(coalesce(n_form_125 * r125, 0) AS DECIMAL(18,2)) AS c125,
         CAST(coalesce(n_form_175 * r175, 0) AS DECIMAL(18,2)) AS c175,
         CAST(coalesce(n_form_50 * r50, 0) AS DECIMAL(18,2)) AS c50
  FROM ledger l CROSS JOIN rates
)
SELECT day,
       CASE day_name WHEN 'Monday' THEN 'الاثنين' WHEN 'Tuesday' THEN 'الثلاثاء'
         WHEN 'Wednesday' THEN 'الأربعاء' WHEN 'Thursday' THEN 'الخميس' WHEN 'Friday' THEN 'الجمعة'
         WHEN 'Saturday' THEN 'السبت' WHEN 'Sunday' THEN 'الأحد' END AS day_name,
       day_status, location, machine_code, n_form_125, n_form_175, n_form_50,
       n_form_125 + n_form_175 + n_form_50 AS n_total, machine_status,
       c125 AS comm_form_125, c175 AS comm_form_175, c50 AS comm_form_50,
       CAST(c125 + c175 + c50 AS DECIMAL(18,2)) AS earned,
       CAST(CASE WHEN machine_status = 'inactive' THEN 0
                 WHEN day_status = 'working' AND c125 + c175 + c50 <= 400 THEN 400
                 ELSE c125 + c175 + c50 END AS DECIMAL(18,2)) AS payable
FROM wide
"""

MACHINE_TOTALS = LEDGER_CTES + """
SELECT machine_code, location, count(*) AS days, CAST(sum(earned) AS DECIMAL(18,2)) AS earned,
       CAST(sum(payable) AS DECIMAL(18,2)) AS payable
FROM ledger GROUP BY machine_code, location
"""

GRAND_TOTAL = LEDGER_CTES + """
SELECT count(DISTINCT (machine_code, location)) AS machines, count(*) AS ledger_rows,
       CAST(coalesce(sum(earned), 0) AS DECIMAL(18,2)) AS earned,
       CAST(coalesce(sum(payable), 0) AS DECIMAL(18,2)) AS payable
FROM ledger
"""

MACHINE_STATEMENTS = LEDGER_CTES + """
SELECT machine_code, location, machine_status, day, day_name, day_status, earned, payable, false AS is_total
FROM ledger
UNION ALL
SELECT machine_code, location, NULL, NULL, NULL, NULL, NULL, CAST(sum(payable) AS DECIMAL(18,2)), true
FROM ledger GROUP BY machine_code, location
"""

MONTHLY_SETTLEMENT = LEDGER_CTES + """
SELECT machine_code, location, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE day_status = 'working') AS working_days,
       CAST(sum(earned) AS DECIMAL(18,2)) AS earned, CAST(sum(payable) AS DECIMAL(18,2)) AS payable,
       CAST(coalesce(sum(payable - earned) FILTER (WHERE payable > earned), 0) AS DECIMAL(18,2)) AS topup
FROM ledger GROUP BY ALL
"""

NETWORK_MONTHLY_TOTALS = LEDGER_CTES + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, strftime(date_trunc('month', day), '%b, %Y') AS label,
       count(DISTINCT (machine_code, location)) AS kiosks, count(*) AS kiosk_days,
       CAST(sum(earned) AS DECIMAL(18,2)) AS earned, CAST(sum(payable) AS DECIMAL(18,2)) AS payable,
       CAST(coalesce(sum(payable - earned) FILTER (WHERE payable > earned), 0) AS DECIMAL(18,2)) AS topup
FROM ledger GROUP BY 1, 2
"""

STATUS_DAY_COUNTS = LEDGER_CTES + """
SELECT machine_code, location, machine_status, day_status, count(*) AS days,
       CAST(sum(payable) AS DECIMAL(18,2)) AS payable
FROM ledger GROUP BY ALL
"""

MINIMUM_SENSITIVITY = LEDGER_CTES + """,
mins AS (SELECT CAST(unnest([0, 200, 300, 400, 500]) AS DECIMAL(18,2)) AS minimum),
alt AS (
  SELECT m.minimum, l.earned,
         CASE WHEN machine_status = 'inactive' THEN 0
              WHEN day_status = 'working' AND earned <= m.minimum THEN m.minimum
              ELSE earned END AS pay
  FROM mins m CROSS JOIN ledger l
)
SELECT m.minimum, CAST(coalesce(sum(a.pay), 0) AS DECIMAL(18,2)) AS payable,
       count(a.pay) FILTER (WHERE a.pay > a.earned) AS raised_days
FROM mins m LEFT JOIN alt a ON a.minimum = m.minimum GROUP BY m.minimum
"""

DEDUP_SETTLEMENT_LEDGER = _ledger_ctes(
    docs_cte="""
raw_unique AS (
  SELECT DISTINCT location, machine_code, doc_type, doc_number, doc_owner, issued_at,
         applicant, kinship, print_status
  FROM prints
),
clean AS (
  SELECT location, machine_code, doc_type, issued_at, CAST(issued_at AS DATE) AS day
  FROM raw_unique
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
)"""
) + """
SELECT machine_code, location, day, earned, day_name, day_status, machine_status, payable FROM ledger
"""

TRIMMED_SETTLEMENT_LEDGER = _ledger_ctes(
    docs_cte="""
clean AS (
  SELECT trim(location) AS location, machine_code, doc_type, issued_at, CAST(issued_at AS DATE) AS day
  FROM prints
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
)""",
    forms="""forms_reg AS (
  SELECT trim(location) AS location,
         arg_max(deploy_date, (fetched_at, machine_code)) AS deploy_date,
         arg_max(remove_date, (fetched_at, machine_code)) AS remove_date
  FROM reg_current WHERE family = 'forms' GROUP BY trim(location)
)""",
) + """
SELECT machine_code, location, day, earned, day_name, day_status, machine_status, payable FROM ledger
"""

MONTH_SETTLEMENT_BACKFILL = (
    _ledger_ctes(
        docs_cte=CLEAN_PRINTS_CTE.replace(
            "AND machine_code <> 9999",
            "AND machine_code <> 9999 AND CAST(issued_at AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'",
        )
    ).replace(
        "span AS (SELECT min(day) AS lo, max(day) AS hi FROM daily)",
        "span AS (SELECT DATE '2024-02-01' AS lo, DATE '2024-02-29' AS hi)",
    )
    + """
SELECT machine_code, location, day, earned, day_name, day_status, machine_status, payable FROM ledger
"""
)
