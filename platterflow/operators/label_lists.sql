WITH label_lists AS (
    SELECT release_id, list_sort(list(DISTINCT label_name), 'ASC', 'NULLS LAST') AS label_name,
           count(DISTINCT label_name) AS label_count
    FROM release_label GROUP BY release_id
)
SELECT * FROM label_lists
