{common/cleaned_tables}
SELECT t_tid AS transaction_id, count(*) AS line_count, list_sort(list_distinct(flatten(list(reasons)))) AS reasons,
       list_sort(coalesce(list(DISTINCT t_sid) FILTER (t_sid IS NOT NULL), [])) AS store_ids,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM checked WHERE t_tid IS NOT NULL
GROUP BY t_tid HAVING min(len(reasons)) > 0
