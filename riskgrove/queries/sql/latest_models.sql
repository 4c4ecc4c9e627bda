-- Every model with the number of higher versions of its name.
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) - 1 AS newer
FROM model_versions
