-- The feed's rows, changes and faulty changes per day of arrival.
-- Builds on: dated_changes
SELECT loaded_at::DATE AS load_day,
       count(*) AS row_count,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (loaded_at > changed_at + INTERVAL 48 HOURS) AS late,
       count(DISTINCT change_id) FILTER (trim(coalesce(order_id, ''), ' ') = '') AS missing_key,
       count(DISTINCT change_id) FILTER (
           trim(order_id, ' ') <> ''
           AND (trim(order_id, ' ') <> order_id OR regexp_matches(order_id, '[A-Z]'))) AS untidy_key,
       count(DISTINCT change_id) FILTER (list_count(texts) > list_count(moments)) AS bad_date
FROM dated_changes
GROUP BY ALL
