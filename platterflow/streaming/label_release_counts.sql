SELECT label_name, count(DISTINCT release_id) AS releases FROM release_label GROUP BY label_name
