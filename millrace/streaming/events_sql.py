"""DuckDB SQL stating what the click follow-up returns once all events have arrived."""

CLICK_FOLLOWUP_SQL = """
WITH clicks AS (SELECT row_number() OVER () AS n, * FROM events
                WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL),
     purchases AS (SELECT * FROM events WHERE event_type = 'purchase')
SELECT c.event_id, c.user_id, c.ts AS clicked_at, p.event_id AS purchase_id, p.ts AS purchased_at
FROM clicks c LEFT JOIN purchases p ON p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY p.ts, p.event_id) = 1
"""
