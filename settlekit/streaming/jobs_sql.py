"""SQL statements (DuckDB dialect) for the streaming outputs' final state."""

CANCELLATION_ALERTS = """
SELECT machine_code, location, date_trunc('hour', issued_at) AS window_start,
       count(*) FILTER (WHERE print_status = 'cancelled') AS cancelled, count(*) AS rows
FROM prints
WHERE location IS NOT NULL AND machine_code IS NOT NULL AND issued_at IS NOT NULL
  AND machine_code <> 9999
GROUP BY ALL
HAVING count(*) FILTER (WHERE print_status = 'cancelled') >= 5
"""
