-- Registry meters with two or more different non-NULL labels.
SELECT meter_id, list_sort(list(DISTINCT category_label) FILTER (WHERE category_label IS NOT NULL)) AS labels,
       count(*) AS n_rows
FROM meter_registry GROUP BY meter_id HAVING count(DISTINCT category_label) >= 2
