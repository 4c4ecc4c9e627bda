-- The latest default model's results by sex, education and marital status.
-- uses: account_risks
WITH segments AS (
    SELECT unnest(['sex', 'education', 'marriage']) AS feature,
           unnest([sex, education, marriage]) AS code, label, (margin > 0)::INT AS flag, probability
    FROM account_risks WHERE label IN (0, 1)
)
SELECT feature, code, count(*) AS row_count, sum(label)::BIGINT AS defaults,
       sum(flag)::BIGINT AS flagged, avg((flag = label)::INT) AS accuracy,
       coalesce(avg(label) FILTER (flag = 1), 0) AS precision,
       coalesce(avg(flag) FILTER (label = 1), 0) AS recall,
       avg(probability) AS mean_probability
FROM segments GROUP BY ALL
