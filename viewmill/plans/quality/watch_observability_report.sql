WITH cells AS (
    SELECT
        date_trunc('month', received_at)::DATE AS month_start,
        unnest(['watch_minutes', 'device', 'country', 'completed_status', 'subtitle_lang']) AS column_name,
        unnest([NULL, device, country, completed_status, subtitle_lang]) AS label,
        unnest([watch_minutes]) AS x
    FROM watch_events
),
months AS (
    SELECT
        month_start,
        column_name,
        ((count(*) - count(label) - count(x)) * 20000 + count(*)) // (2 * count(*)) AS points,
        coalesce(list(DISTINCT label) FILTER (label IS NOT NULL), []) AS labels,
        min(x) AS low,
        max(x) AS high
    FROM cells
    GROUP BY ALL
),
paired AS (
    SELECT
        *,
        points - lag(points) OVER series AS moved,
        lag(labels) OVER series AS earlier,
        (low < lag(low) OVER series OR high > lag(high) OVER series) IS TRUE AS range_widened
    FROM months
    WINDOW series AS (PARTITION BY column_name ORDER BY month_start)
),
compared AS (
    SELECT
        month_start,
        column_name,
        points / 10000 AS null_rate,
        moved / 10000 AS null_rate_change,
        abs(moved) > 500 AS null_drift,
        list_sort(list_filter(labels, lambda v: NOT list_contains(earlier, v))) AS new_values,
        list_sort(list_filter(earlier, lambda v: NOT list_contains(labels, v))) AS missing_values,
        range_widened
    FROM paired
    WHERE moved IS NOT NULL
)
SELECT *, null_drift OR range_widened OR len(new_values) + len(missing_values) > 0 AS any_drift FROM compared
