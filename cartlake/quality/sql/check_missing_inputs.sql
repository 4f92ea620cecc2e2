SELECT file_name, max(due_at) AS due_at, arrived_at,
    CASE
        WHEN count(landing_manifest.file_name) = 0 THEN 'unexpected'
        WHEN coalesce(max(length(content)), 0) = 0 THEN 'missing'
        WHEN arrived_at > max(due_at) THEN 'late'
        ELSE 'ok'
    END AS status
FROM landing_manifest FULL JOIN landing_files USING (file_name)
GROUP BY file_name, arrived_at
