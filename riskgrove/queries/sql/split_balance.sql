-- Each column's counts and means in the train and test folders, and their standardised difference.
-- uses: csv_cells, feature_names
WITH sides AS (
    SELECT folder, name, count(*) AS n, avg(value) AS mean, var_pop(value) AS variance,
           count(DISTINCT value) AS kinds
    FROM csv_cells
    WHERE fault IS NULL AND isfinite(value) AND (position < 24 OR value IN (0, 1))
    GROUP BY ALL
)
SELECT name AS column_name, coalesce(a.n, 0) AS train_count, coalesce(b.n, 0) AS test_count,
       a.mean AS train_mean, b.mean AS test_mean,
       CASE WHEN a.kinds + b.kinds > 2
            THEN (b.mean - a.mean) / sqrt((a.variance + b.variance) / 2) END AS std_difference
FROM feature_names
LEFT JOIN (FROM sides WHERE folder = 'train') AS a USING (name)
LEFT JOIN (FROM sides WHERE folder = 'test') AS b USING (name)
