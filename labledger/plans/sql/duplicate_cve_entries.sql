SELECT reference, list_sort(list(DISTINCT id)) AS cve_ids, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
FROM cves WHERE reference IS NOT NULL GROUP BY reference HAVING count(*) > 1
