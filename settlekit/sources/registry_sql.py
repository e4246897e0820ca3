"""SQL statements (DuckDB dialect) for the registry queries."""

from ..plans.settlement_sql import REGISTRY_FLAT_CTE

_W = "WITH " + REGISTRY_FLAT_CTE

FLATTEN_REGISTRY = _W + """
SELECT doc_id, fetched_at, family, location, machine_code, name, deploy_date, remove_date, status
FROM reg_flat
"""

LOAD_REGISTRY = _W + """
SELECT family, location, machine_code, name, deploy_date, remove_date, status, fetched_at
FROM reg_current
"""

ORDER_REGISTRY = _W + """
SELECT row_number() OVER (ORDER BY machine_code, location) AS position,
       location, machine_code, name, deploy_date, remove_date, status
FROM reg_current WHERE family = 'forms'
"""

REGISTRY_HISTORY = _W + """,
ordered AS (
  SELECT *, lag((machine_code, name, deploy_date, remove_date, status))
              OVER (PARTITION BY family, location ORDER BY fetched_at, doc_id) AS prev
  FROM reg_flat
),
versions AS (
  SELECT * FROM ordered
  WHERE prev IS NULL OR prev IS DISTINCT FROM (machine_code, name, deploy_date, remove_date, status)
)
SELECT family, location, machine_code, name, deploy_date, remove_date, status,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY family, location ORDER BY fetched_at, doc_id) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY family, location ORDER BY fetched_at, doc_id) IS NULL AS is_current
FROM versions
"""

REGISTRY_VALIDATION = """
WITH reg_json AS (
  SELECT doc_id,
         json_transform(body, '"MAP(VARCHAR, MAP(VARCHAR, STRUCT(code BIGINT, name VARCHAR, DeployDate VARCHAR, RemoveDate VARCHAR, Status VARCHAR)))"') AS j
  FROM registry_docs
),
e AS (
  SELECT doc_id, unnest(map_keys(j['forms'])) AS location, unnest(map_values(j['forms'])) AS r
  FROM reg_json WHERE j['forms'] IS NOT NULL
),
v AS (
  SELECT doc_id, location, r.code AS machine_code, r.DeployDate AS dt, r.RemoveDate AS rt,
         CASE WHEN regexp_full_match(r.DeployDate, '\\d{1,2}-\\d{1,2}-\\d{4}')
              THEN CAST(try_strptime(r.DeployDate, '%d-%m-%Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(r.RemoveDate, '\\d{1,2}-\\d{1,2}-\\d{4}')
              THEN CAST(try_strptime(r.RemoveDate, '%d-%m-%Y') AS DATE) END AS rm
  FROM e
),
f AS (
  SELECT *,
         (dt <> '' AND d IS NULL) OR (rt <> '' AND rm IS NULL) AS bad_date,
         d IS NOT NULL AND rm IS NOT NULL AND rm < d AS remove_before_deploy,
         count(*) OVER (PARTITION BY doc_id, trim(location)) > 1 AS trim_collision,
         machine_code IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, machine_code) > 1 AS code_reused
  FROM v
)
SELECT doc_id, location, 'bad_date' AS issue, machine_code FROM f WHERE bad_date
UNION ALL SELECT doc_id, location, 'remove_before_deploy', machine_code FROM f WHERE remove_before_deploy
UNION ALL SELECT doc_id, location, 'trim_collision', machine_code FROM f WHERE trim_collision
UNION ALL SELECT doc_id, location, 'code_reused', machine_code FROM f WHERE code_reused
"""
