"""DuckDB reference SQL for the event queries."""

from siftline.queries.macros_sql import ANOMALY_DIRECTION, finite_or_null, z_score

_CLEANED_EVENTS_CTE = f"""
tidy AS (
    SELECT event_id, user_id, nullif(event_type, '') AS event_type, ts::DATE AS event_date,
           {finite_or_null("amount")} AS amount
    FROM shop_events)"""

_EVENT_AGGREGATES = "count(event_id) AS event_count, coalesce(sum(amount), 0) AS total_amount, avg(amount) AS average_amount"

SUMMARY_BY_TYPE = f"WITH {_CLEANED_EVENTS_CTE} SELECT event_type, {_EVENT_AGGREGATES} FROM tidy GROUP BY event_type"

RANKED_SUMMARY_BY_TYPE = f"""
SELECT *, (row_number() OVER (ORDER BY event_type NULLS LAST))::INT AS place FROM ({SUMMARY_BY_TYPE})
"""

SUMMARY_BY_DAY = f"WITH {_CLEANED_EVENTS_CTE} SELECT event_date, event_type, {_EVENT_AGGREGATES} FROM tidy GROUP BY event_date, event_type"

SUMMARY_RECONCILIATION = f"""
WITH {_CLEANED_EVENTS_CTE},
by_ids AS (SELECT event_type, {_EVENT_AGGREGATES} FROM tidy WHERE event_type IS NOT NULL GROUP BY event_type),
by_rows AS (SELECT event_type, count(*) AS row_count, {_EVENT_AGGREGATES} FROM tidy GROUP BY event_type)
SELECT event_type, l.event_count AS left_count, r.row_count AS right_count,
       l.total_amount AS left_total, r.total_amount AS right_total,
       l.average_amount AS left_average, r.average_amount AS right_average,
       CASE WHEN left_count IS NULL THEN 'right_only' WHEN left_count = right_count THEN 'match'
            ELSE 'differs' END AS verdict
FROM by_rows r LEFT JOIN by_ids l USING (event_type)
"""

PIVOT_BY_USER = f"""
WITH {_CLEANED_EVENTS_CTE}
SELECT user_id,
       count(*) FILTER (event_type = 'browse') AS browse_events,
       count(*) FILTER (event_type = 'search') AS search_events,
       count(*) FILTER (event_type = 'basket') AS basket_events,
       count(*) FILTER (event_type = 'payment') AS payment_events,
       count(*) FILTER (event_type = 'reversal') AS reversal_events,
       count(*) - browse_events - search_events - basket_events - payment_events - reversal_events AS other_events,
       count(*) AS total_events,
       coalesce(sum(amount) FILTER (event_type = 'payment'), 0) AS payment_amount,
       coalesce(sum(amount) FILTER (event_type = 'reversal'), 0) AS reversal_amount
FROM tidy WHERE user_id IS NOT NULL GROUP BY user_id
"""

ANOMALY_DAYS = f"""
WITH scored AS (
    SELECT event_type, event_date, event_count, {z_score("event_count", "event_type")} AS z_score
    FROM ({SUMMARY_BY_DAY}) WHERE event_type IS NOT NULL AND event_date IS NOT NULL)
SELECT *, {ANOMALY_DIRECTION} AS direction FROM scored WHERE abs(z_score) >= 2
"""
