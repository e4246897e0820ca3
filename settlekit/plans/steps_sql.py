"""SQL statements (DuckDB dialect) for the intermediate settlement steps."""

from .settlement_sql import CLEAN_PRINTS_CTE, LEDGER_CTES

_W = "WITH " + CLEAN_PRINTS_CTE

CLEAN_PRINTS = _W + "\nSELECT * FROM clean"

DAILY_COUNTS = _W + """
SELECT day, location, machine_code, doc_type, count(*) AS n FROM clean GROUP BY ALL
"""

PIVOT_COUNTS = _W + """
SELECT day, location, machine_code,
       count(*) FILTER (WHERE doc_type = 'form_50') AS n_form_50,
       count(*) FILTER (WHERE doc_type = 'form_125') AS n_form_125,
       count(*) FILTER (WHERE doc_type = 'form_175') AS n_form_175
FROM clean GROUP BY ALL
"""

PRICE_BY_RATE = _W + """,
dc AS (SELECT day, location, machine_code, doc_type, count(*) AS n FROM clean GROUP BY ALL)
SELECT dc.day, dc.location, dc.machine_code, dc.doc_type, dc.n, r.rate,
       CAST(coalesce(dc.n * r.rate, 0) AS DECIMAL(18,2)) AS comm
FROM dc LEFT JOIN rate_card r ON dc.doc_type = r.doc_type
"""

DAILY_COMMISSION = _W + """
SELECT c.machine_code, c.location, c.day, count(*) AS documents,
       CAST(coalesce(sum(r.rate), 0) AS DECIMAL(18,2)) AS earned
FROM clean c LEFT JOIN rate_card r ON c.doc_type = r.doc_type GROUP BY ALL
"""

DISTINCT_MACHINES = _W + """
SELECT machine_code, location, min(day) AS first_day, max(day) AS last_day, count(*) AS documents
FROM clean GROUP BY ALL
"""

DATE_BOUNDS = _W + """
SELECT min(day) AS first_day, max(day) AS last_day,
       coalesce(CAST(max(day) - min(day) + 1 AS BIGINT), 0) AS days
FROM clean
"""

DATE_SPINE = _W + """,
span AS (SELECT min(day) AS lo, max(day) AS hi FROM clean)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
"""

DAY_CALENDAR = _W + """,
span AS (SELECT min(day) AS lo, max(day) AS hi FROM clean),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day, strftime(day, '%A') AS day_name,
       CASE strftime(day, '%A') WHEN 'Monday' THEN 'الاثنين' WHEN 'Tuesday' THEN 'الثلاثاء'
         WHEN 'Wednesday' THEN 'الأربعاء' WHEN 'Thursday' THEN 'الخميس' WHEN 'Friday' THEN 'الجمعة'
         WHEN 'Saturday' THEN 'السبت' WHEN 'Sunday' THEN 'الأحد' END AS day_name_ar,
       CASE WHEN dayofweek(day) = 5 THEN 'weekly_off'
            WHEN day IN (SELECT day FROM holidays) THEN 'holiday' ELSE 'working' END AS day_status,
       day IN (SELECT day FROM holidays) AS is_holiday
FROM days
"""

MACHINE_DAY_GRID = LEDGER_CTES + """
SELECT machine_code, location, day FROM ledger
"""

DENSIFY_DAILY = LEDGER_CTES + """
SELECT machine_code, location, day, documents, earned, is_gap FROM ledger
"""

MACHINE_STATUS = LEDGER_CTES + """
SELECT l.machine_code, l.location, l.day, f.location IS NOT NULL AS registered,
       f.deploy_date, f.remove_date, l.machine_status
FROM ledger l LEFT JOIN forms_reg f ON f.location = l.location
"""

MINIMUM_GUARANTEE = LEDGER_CTES + """
SELECT machine_code, location, day, day_status, earned,
       CAST(CASE WHEN day_status IN ('weekly_off', 'holiday') THEN earned
                 ELSE greatest(earned, 400) END AS DECIMAL(18,2)) AS guaranteed
FROM ledger
"""

MACHINE_KEYS = _W + """,
m AS (SELECT DISTINCT machine_code, location FROM clean)
SELECT machine_code, location, CAST(machine_code AS VARCHAR) || '_' || location AS machine_key,
       machine_code AS split_code, location AS split_location
FROM m
"""

STRIP_PERSONAL_DATA = """
SELECT row_no, location, machine_code, doc_type, issued_at, print_status, export_file, exported_at
FROM prints
"""

DERIVE_REGISTRY = _W + """
SELECT location, arg_max(machine_code, (issued_at, export_file, row_no)) AS machine_code,
       count(DISTINCT machine_code) AS codes_seen,
       CAST(NULL AS DATE) AS deploy_date, CAST(NULL AS DATE) AS remove_date
FROM clean GROUP BY location
"""

PERIOD_CHECK = _W + """,
span AS (SELECT min(day) AS lo, max(day) AS hi FROM clean),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
m AS (SELECT count(DISTINCT date_trunc('month', day)) AS n FROM days)
SELECT m.n AS n_months, span.lo AS first_day, span.hi AS last_day,
       CASE WHEN m.n = 1 THEN strftime(span.lo, '%b, %Y') END AS label, m.n = 1 AS single_month
FROM span, m
"""
