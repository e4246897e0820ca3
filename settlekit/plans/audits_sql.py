"""SQL statements (DuckDB dialect) for the audits."""

from .settlement_sql import CLEAN_PRINTS_CTE, LEDGER_CTES, REGISTRY_FLAT_CTE

_KEPT = """
kept AS (
  SELECT *, CAST(issued_at AS DATE) AS day FROM prints
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
)"""

_W = "WITH " + CLEAN_PRINTS_CTE

LOCATION_MONTHLY_SUMMARY = LEDGER_CTES + """
SELECT location, CAST(date_trunc('month', day) AS DATE) AS month,
       count(DISTINCT machine_code) AS kiosks, CAST(sum(documents) AS BIGINT) AS documents,
       CAST(sum(earned) AS DECIMAL(18,2)) AS earned, CAST(sum(payable) AS DECIMAL(18,2)) AS payable,
       count(*) FILTER (WHERE machine_status = 'inactive') AS inactive_days,
       count(*) FILTER (WHERE machine_status IS NULL) AS unregistered_days
FROM ledger GROUP BY ALL
"""

WEEKDAY_PROFILE = LEDGER_CTES + """
SELECT machine_code, location, day_name AS weekday, count(*) AS days,
       CAST(sum(documents) AS BIGINT) AS documents, sum(documents) / count(*) AS avg_documents
FROM ledger GROUP BY ALL
"""

HOURLY_PROFILE = _W + """
SELECT location, CAST(hour(issued_at) AS INTEGER) AS hour, count(*) AS documents,
       count(DISTINCT day) AS days
FROM clean GROUP BY ALL
"""

UNREGISTERED_LOCATIONS = "WITH " + CLEAN_PRINTS_CTE + "," + REGISTRY_FLAT_CTE + """,
forms AS (SELECT location FROM reg_current WHERE family = 'forms'),
per_loc AS (
  SELECT location, list_sort(list_distinct(list(machine_code))) AS codes, count(*) AS documents,
         min(day) AS first_day, max(day) AS last_day
  FROM clean GROUP BY location
)
SELECT p.location, p.codes, p.documents, p.first_day, p.last_day,
       EXISTS (SELECT 1 FROM forms f WHERE trim(f.location) = trim(p.location)) AS trimmed_match
FROM per_loc p WHERE p.location NOT IN (SELECT location FROM forms)
"""

REGISTRY_KEY_WHITESPACE = "WITH " + CLEAN_PRINTS_CTE + "," + REGISTRY_FLAT_CTE + """,
locs AS (SELECT location, count(*) AS documents FROM clean GROUP BY location)
SELECT r.location AS registry_location, l.location AS print_location, r.machine_code, l.documents
FROM reg_current r JOIN locs l ON trim(r.location) = trim(l.location) AND r.location <> l.location
WHERE r.family = 'forms'
"""

INACTIVE_PRINTS = LEDGER_CTES + """
SELECT l.machine_code, l.location, l.day, l.documents, l.earned, l.payable,
       CASE WHEN f.deploy_date IS NULL THEN 'no_deploy_date'
            WHEN l.day < f.deploy_date THEN 'before_deploy' ELSE 'after_remove' END AS reason
FROM ledger l JOIN forms_reg f ON f.location = l.location
WHERE l.machine_status = 'inactive' AND l.documents > 0
"""

RELOCATED_MACHINES = _W + """,
m AS (SELECT machine_code, location, min(day) AS first_day, max(day) AS last_day, count(*) AS documents
      FROM clean GROUP BY ALL),
n AS (SELECT machine_code, count(*) AS n_locations FROM m GROUP BY machine_code HAVING count(*) >= 2)
SELECT m.machine_code, m.location, n.n_locations, m.first_day, m.last_day, m.documents
FROM m JOIN n USING (machine_code)
"""

SHARED_LOCATIONS = _W + """
SELECT location, list_sort(list_distinct(list(machine_code))) AS codes, count(*) AS documents
FROM clean GROUP BY location HAVING count(DISTINCT machine_code) >= 2
"""

LATE_ROWS_REPORT = "WITH " + _KEPT + """
SELECT machine_code, location, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(exported_at AS DATE) - day > 2) AS late_rows,
       CAST(max(CAST(exported_at AS DATE) - day) AS INTEGER) AS max_lag
FROM kept GROUP BY ALL HAVING count(*) FILTER (WHERE CAST(exported_at AS DATE) - day > 2) > 0
"""

IDLE_STREAKS = LEDGER_CTES + """,
g AS (
  SELECT machine_code, location, day,
         day - CAST(row_number() OVER (PARTITION BY machine_code, location ORDER BY day) AS INTEGER) AS grp
  FROM ledger WHERE is_gap
),
runs AS (SELECT machine_code, location, count(*) AS len, min(day) AS start FROM g GROUP BY machine_code, location, grp),
best AS (
  SELECT machine_code, location, sum(len) AS idle_days, max(len) AS longest_run,
         arg_min(start, (-len, start)) AS run_start
  FROM runs GROUP BY ALL
),
m AS (SELECT DISTINCT machine_code, location FROM ledger)
SELECT m.machine_code, m.location, CAST(coalesce(b.idle_days, 0) AS BIGINT) AS idle_days,
       CAST(coalesce(b.longest_run, 0) AS BIGINT) AS longest_run, b.run_start
FROM m LEFT JOIN best b USING (machine_code, location)
"""

TOP_KIOSKS_MONTHLY = LEDGER_CTES + """,
monthly AS (
  SELECT machine_code, location, CAST(date_trunc('month', day) AS DATE) AS month,
         CAST(sum(earned) AS DECIMAL(18,2)) AS earned, CAST(sum(payable) AS DECIMAL(18,2)) AS payable
  FROM ledger GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY earned DESC, machine_code,
         location COLLATE "C") AS INTEGER) AS position FROM monthly
)
SELECT month, position, machine_code, location, earned, payable FROM ranked WHERE position <= 10
"""

CANCELLATION_RATE = """
SELECT machine_code, location, CAST(date_trunc('month', issued_at) AS DATE) AS month,
       count(*) AS rows, count(*) FILTER (WHERE print_status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE print_status IS NULL) AS unknown,
       (count(*) FILTER (WHERE print_status = 'cancelled')) / count(*) AS rate
FROM prints
WHERE location IS NOT NULL AND machine_code IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
GROUP BY ALL
"""

DEPLOYMENT_RECONCILIATION = "WITH " + CLEAN_PRINTS_CTE + "," + REGISTRY_FLAT_CTE + """,
f AS (SELECT location, deploy_date, remove_date FROM reg_current WHERE family = 'forms'),
d AS (SELECT DISTINCT machine_code, location, day FROM clean)
SELECT d.machine_code, d.location, min(d.day) AS first_day, max(d.day) AS last_day,
       f.deploy_date, f.remove_date,
       count(*) FILTER (WHERE f.deploy_date IS NULL OR d.day < f.deploy_date) AS days_before_deploy,
       count(*) FILTER (WHERE f.remove_date IS NOT NULL AND d.day > f.remove_date) AS days_after_remove
FROM d JOIN f USING (location)
GROUP BY d.machine_code, d.location, f.deploy_date, f.remove_date
"""

EXPORT_FILE_INVENTORY = """
SELECT export_file, max(exported_at) AS exported_at, count(*) AS rows,
       count(*) FILTER (WHERE (print_status IS NULL OR print_status <> 'cancelled')
                          AND location IS NOT NULL AND machine_code IS NOT NULL
                          AND doc_type IS NOT NULL AND issued_at IS NOT NULL
                          AND machine_code <> 9999) AS kept,
       count(*) FILTER (WHERE print_status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE location IS NULL OR machine_code IS NULL OR doc_type IS NULL
                          OR issued_at IS NULL) AS null_keys,
       max(row_no) AS max_row_no, min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM prints GROUP BY export_file
"""

REPEATED_DOCUMENTS = "WITH " + _KEPT + """
SELECT machine_code, location, doc_type, issued_at, doc_number, CAST(issued_at AS DATE) AS day,
       count(*) AS copies, count(DISTINCT export_file) AS files,
       min(export_file COLLATE "C") AS first_file
FROM kept WHERE doc_number IS NOT NULL
GROUP BY machine_code, location, doc_type, issued_at, doc_number HAVING count(*) > 1
"""

DOC_TYPE_AUDIT = _W + """
SELECT doc_type, count(*) AS rows,
       doc_type IN (SELECT doc_type FROM rate_card) AS priced,
       lower(trim(doc_type)) IN (SELECT doc_type FROM rate_card) AS normalized_match,
       count(DISTINCT (machine_code, location)) AS kiosks
FROM clean GROUP BY doc_type
"""

ISSUE_TIME_ANOMALIES = """
SELECT export_file, row_no, machine_code, location, issued_at, exported_at,
       CAST(CAST(exported_at AS DATE) - CAST(issued_at AS DATE) AS INTEGER) AS lag_days,
       CASE WHEN issued_at > exported_at THEN 'after_export' ELSE 'too_early' END AS reason
FROM prints
WHERE issued_at IS NOT NULL
  AND (issued_at > exported_at OR issued_at < exported_at - INTERVAL 60 DAY)
"""

DAILY_NETWORK_TOTALS = LEDGER_CTES + """
SELECT day, any_value(day_status) AS day_status,
       count(*) FILTER (WHERE documents > 0) AS kiosks, CAST(sum(documents) AS BIGINT) AS documents,
       CAST(sum(earned) AS DECIMAL(18,2)) AS earned, CAST(sum(payable) AS DECIMAL(18,2)) AS payable,
       count(*) FILTER (WHERE machine_status = 'active') AS active_kiosks
FROM ledger GROUP BY day
"""

KIOSK_SITE_GROUPS = "WITH RECURSIVE " + CLEAN_PRINTS_CTE + """,
pairs AS (SELECT DISTINCT machine_code, location FROM clean),
e AS (
  SELECT 'c' || machine_code AS a, 'l' || location AS b FROM pairs
  UNION SELECT 'l' || location, 'c' || machine_code FROM pairs
),
reach(node, src) AS (
  SELECT DISTINCT 'c' || machine_code, machine_code FROM pairs
  UNION
  SELECT e.b, r.src FROM reach r JOIN e ON e.a = r.node
),
label AS (SELECT node, min(src) AS group_id FROM reach GROUP BY node),
labelled AS (
  SELECT p.machine_code, p.location, l.group_id
  FROM pairs p JOIN label l ON l.node = 'c' || p.machine_code
)
SELECT machine_code, location, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_pairs,
       (SELECT count(DISTINCT x.machine_code) FROM labelled x WHERE x.group_id = labelled.group_id) AS group_codes
FROM labelled
"""

# Each month settled again from only the rows exported before its close (00:00 on
# the 6th of the next month), compared with the final monthly payable.
LATE_FILE_RESTATEMENT = LEDGER_CTES + """,
kept AS (
  SELECT *, CAST(issued_at AS DATE) AS day FROM prints
  WHERE (print_status IS NULL OR print_status <> 'cancelled')
    AND location IS NOT NULL AND machine_code IS NOT NULL
    AND doc_type IS NOT NULL AND issued_at IS NOT NULL AND machine_code <> 9999
),
c_priced AS (
  SELECT k.machine_code, k.location, k.day, k.exported_at, coalesce(r.rate, 0) AS rate
  FROM kept k LEFT JOIN rate_card r ON k.doc_type = r.doc_type
),
c_months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
),
c_sub AS (
  SELECT m.month, p.* FROM c_months m
  JOIN c_priced p ON p.exported_at < CAST(m.month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
),
c_daily AS (SELECT month, machine_code, location, day, sum(rate) AS earned FROM c_sub GROUP BY ALL),
c_span AS (SELECT month, min(day) AS lo, max(day) AS hi FROM c_daily GROUP BY month),
c_machines AS (SELECT DISTINCT month, machine_code, location FROM c_daily),
c_days AS (
  SELECT month, CAST(unnest(generate_series(greatest(lo, month), least(hi, last_day(month)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c_span WHERE greatest(lo, month) <= least(hi, last_day(month))
),
c_grid AS (
  SELECT m.month, m.machine_code, m.location, d.day, coalesce(dl.earned, 0) AS earned,
         CASE WHEN dayofweek(d.day) = 5 THEN 'weekly_off'
              WHEN d.day IN (SELECT day FROM holidays) THEN 'holiday' ELSE 'working' END AS day_status,
         CASE WHEN f.location IS NULL THEN NULL
              WHEN f.deploy_date IS NULL THEN 'inactive'
              WHEN f.deploy_date <= d.day AND (f.remove_date IS NULL OR d.day <= f.remove_date) THEN 'active'
              ELSE 'inactive' END AS status
  FROM c_machines m JOIN c_days d ON d.month = m.month
  LEFT JOIN c_daily dl ON dl.month = m.month AND dl.machine_code = m.machine_code
                      AND dl.location = m.location AND dl.day = d.day
  LEFT JOIN forms_reg f ON f.location = m.location
),
c_at_close AS (
  SELECT machine_code, location, month,
         sum(CASE WHEN status = 'inactive' THEN 0
                  WHEN day_status = 'working' AND earned <= 400 THEN 400 ELSE earned END) AS p
  FROM c_grid GROUP BY ALL
),
c_final AS (
  SELECT machine_code, location, CAST(date_trunc('month', day) AS DATE) AS month, sum(payable) AS p
  FROM ledger GROUP BY ALL
),
c_late AS (
  SELECT machine_code, location, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n
  FROM kept
  WHERE exported_at >= CAST(date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
  GROUP BY ALL
),
c_joined AS (
  SELECT coalesce(a.machine_code, f.machine_code) AS machine_code,
         coalesce(a.location, f.location) AS location,
         coalesce(a.month, f.month) AS month,
         coalesce(a.p, 0) AS pa, coalesce(f.p, 0) AS pf
  FROM c_at_close a FULL JOIN c_final f
    ON a.machine_code = f.machine_code AND a.location = f.location AND a.month = f.month
)
SELECT j.machine_code, j.location, j.month,
       CAST(j.pa AS DECIMAL(18,2)) AS payable_at_close, CAST(j.pf AS DECIMAL(18,2)) AS payable_final,
       CAST(j.pf - j.pa AS DECIMAL(18,2)) AS delta, coalesce(l.n, 0) AS late_rows
FROM c_joined j LEFT JOIN c_late l
  ON l.machine_code = j.machine_code AND l.location = j.location AND l.month = j.month
WHERE j.pf - j.pa <> 0 OR coalesce(l.n, 0) <> 0
"""

VOLUME_ANOMALIES = LEDGER_CTES + """,
rng AS (SELECT machine_code, location, min(day) AS lo, max(day) AS hi FROM ledger WHERE documents > 0 GROUP BY ALL),
active AS (
  SELECT l.machine_code, l.location, l.day, strftime(l.day, '%A') AS weekday, l.documents
  FROM ledger l JOIN rng r USING (machine_code, location) WHERE l.day BETWEEN r.lo AND r.hi
),
med AS (
  SELECT machine_code, location, weekday, quantile_disc(documents, 0.5) AS expected, count(*) AS days
  FROM active GROUP BY ALL
),
dev AS (
  SELECT a.*, m.expected, m.days, abs(a.documents - m.expected) AS absdev
  FROM active a JOIN med m USING (machine_code, location, weekday)
),
mad AS (SELECT machine_code, location, weekday, quantile_disc(absdev, 0.5) AS mad FROM dev GROUP BY ALL),
scored AS (
  SELECT d.*, m.mad, (d.documents - d.expected) / (1.4826 * m.mad + 1.0) AS score
  FROM dev d JOIN mad m USING (machine_code, location, weekday)
)
SELECT machine_code, location, day, weekday, CAST(documents AS BIGINT) AS documents,
       CAST(expected AS DOUBLE) AS expected, CAST(mad AS DOUBLE) AS mad, round(score, 3) AS score,
       CASE WHEN score > 0 THEN 'high' ELSE 'low' END AS direction
FROM scored WHERE abs(score) > 3.5 AND days >= 4
"""

# Exact quantiles at rank ceil(q * n); the estimates must land within the allowed
# rank tolerance of these, and do exactly for groups this small.
APPROX_EARNED_QUANTILES = LEDGER_CTES + """,
ranked AS (
  SELECT machine_code, location, earned,
         row_number() OVER (PARTITION BY machine_code, location ORDER BY earned) AS rk,
         count(*) OVER (PARTITION BY machine_code, location) AS n
  FROM ledger
)
SELECT machine_code, location, max(n) AS days,
       max(earned) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(earned) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM ranked GROUP BY machine_code, location
"""
