-- The accounts added, removed, changed and unchanged from each version to the next.
-- uses: dataset_versions
WITH history AS (
    SELECT dataset_name, dataset_version, upload_id,
           lag(dataset_version) OVER in_order AS previous_version,
           lag(upload_id) OVER in_order AS previous_upload
    FROM dataset_versions
    WINDOW in_order AS (PARTITION BY dataset_name ORDER BY submitted_at, upload_id)
), accounts AS (
    SELECT upload_id, account_id,
           list_sort(list(DISTINCT row(*COLUMNS(* EXCLUDE (upload_id, account_id))))) AS contents
    FROM credit_accounts WHERE account_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT upload_id, now.contents AS now_rows, before.contents AS before_rows
    FROM accounts AS now
    FULL JOIN (
        SELECT h.upload_id, account_id, contents
        FROM history AS h JOIN accounts AS a ON a.upload_id = h.previous_upload
    ) AS before USING (upload_id, account_id)
)
SELECT dataset_name, dataset_version, previous_version,
       count(now_rows) FILTER (before_rows IS NULL) AS added,
       count(before_rows) FILTER (now_rows IS NULL) AS removed,
       count(now_rows) FILTER (
           before_rows IS NOT NULL AND now_rows IS DISTINCT FROM before_rows) AS changed,
       count(now_rows) FILTER (now_rows IS NOT DISTINCT FROM before_rows) AS unchanged
FROM history LEFT JOIN compared USING (upload_id)
GROUP BY ALL
