"""DuckDB SQL equivalents of the log queries."""

from siftline.queries.macros_sql import ANOMALY_DIRECTION, percent_change, z_score

_LOG_CTE = """
log AS (
    SELECT coalesce(ip, '') AS ip, coalesce(path, '') AS path, coalesce(status, '') AS status,
           substr(coalesce(ts, ''), 12, 2) AS hour_of_day,
           CASE WHEN strftime(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = ts
                THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%S') END AS moment,
           CASE WHEN regexp_full_match(bytes, '[0-9]{1,18}') THEN TRY_CAST(bytes AS BIGINT) END AS size
    FROM access_log)"""

_SECTION_CTES = f"""{_LOG_CTE},
sections AS (
    SELECT 'status' AS section, status AS label, count(*) AS requests FROM log GROUP BY status
    UNION ALL SELECT 'path', path, count(*) FROM log GROUP BY path
    UNION ALL SELECT 'hour', hour_of_day, count(*) FROM log GROUP BY hour_of_day
    UNION ALL SELECT 'ip', ip, count(*) FROM log GROUP BY ip
    UNION ALL SELECT 'total', 'all', count(*) FROM log
    UNION ALL SELECT 'total', '5xx', count(*) FROM log WHERE status LIKE '5%')"""

_HOURLY_CTES = f"""{_LOG_CTE},
hourly AS (
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS requests,
           count(*) FILTER (status LIKE '5%') AS errors, 100 * errors / requests AS error_pct
    FROM log GROUP BY hour_start)"""

LOG_REPORT = f"""
WITH {_SECTION_CTES}
SELECT *, coalesce(100 * requests / nullif((SELECT count(*) FROM log), 0), 0) AS share_pct,
       row_number() OVER (PARTITION BY section
                          ORDER BY CASE WHEN section IN ('path', 'ip') THEN -requests END, label) AS place
FROM sections QUALIFY section <> 'ip' OR place <= 10
"""

LOG_COUNTS = f"WITH {_SECTION_CTES} SELECT * FROM sections WHERE section <> 'ip' AND requests > 0"

IP_COUNTS = f"""
WITH {_LOG_CTE} SELECT ip, count(*) AS requests, count(*) FILTER (status LIKE '5%') AS errors FROM log GROUP BY ip
"""

HOURLY_ERRORS = f"WITH {_HOURLY_CTES} SELECT * FROM hourly"

ERROR_ANOMALY_HOURS = f"""
WITH {_HOURLY_CTES},
scored AS (SELECT *, {z_score("error_pct")} AS z_score FROM hourly WHERE hour_start IS NOT NULL)
SELECT *, {ANOMALY_DIRECTION} AS direction FROM scored WHERE abs(z_score) >= 2
"""

PATH_ERROR_RATES = f"""
WITH {_LOG_CTE}
SELECT path, count(*) AS requests,
       count(*) FILTER (status LIKE '2%') AS status_2xx, count(*) FILTER (status LIKE '3%') AS status_3xx,
       count(*) FILTER (status LIKE '4%') AS status_4xx, count(*) FILTER (status LIKE '5%') AS status_5xx,
       count(*) FILTER (left(status, 1) NOT IN ('2', '3', '4', '5')) AS status_other,
       100 * status_5xx / requests AS error_pct
FROM log GROUP BY path
"""

TOP_IPS_PER_PATH = f"""
WITH {_LOG_CTE}, pairs AS (SELECT path, ip, count(*) AS requests FROM log GROUP BY path, ip)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY requests DESC, ip))::INT AS place, ip, requests,
       100 * requests / sum(requests) OVER (PARTITION BY path) AS share_pct
FROM pairs QUALIFY place <= 10
"""

IP_PERIOD_CHANGES = f"""
WITH {_LOG_CTE}, aged AS (SELECT ip, (SELECT max(moment::DATE) FROM log) - moment::DATE AS age FROM log)
SELECT ip, count(*) FILTER (age < 7) AS current_requests, count(*) FILTER (age >= 7) AS previous_requests,
       {percent_change("current_requests", "previous_requests")} AS change_pct
FROM aged WHERE age < 14 GROUP BY ip
"""

RESPONSE_SIZE_BOX_STATS_BY_PATH = f"""
WITH {_LOG_CTE},
boxes AS (
    SELECT path, count(size) AS n, quantile_cont(size::DOUBLE, 0.25) AS q1,
           quantile_cont(size::DOUBLE, 0.5) AS median, quantile_cont(size::DOUBLE, 0.75) AS q3
    FROM log GROUP BY path),
marked AS (
    SELECT *, size BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM log JOIN boxes USING (path) WHERE size IS NOT NULL)
SELECT path, n, q1, median, q3, min(size) FILTER (inside) AS whisker_low, max(size) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM marked GROUP BY ALL
"""
