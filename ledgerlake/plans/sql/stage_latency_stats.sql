-- Nearest-rank percentiles: the smallest value whose rank reaches ceil(p * n).
WITH d AS (
    SELECT date_trunc('month', ingested_at) AS month, file_extension,
           (epoch_us(ingested_at) - epoch_us(source_modified_at)) / 1e6 AS wait_s,
           (epoch_us(extracted_at) - epoch_us(ingested_at)) / 1e6 AS work_s
    FROM doc_extractions
), w AS (
    SELECT *, row_number() OVER (PARTITION BY month, file_extension ORDER BY wait_s) AS rw,
           row_number() OVER (PARTITION BY month, file_extension ORDER BY work_s) AS rk,
           count(*) OVER (PARTITION BY month, file_extension) AS n
    FROM d
)
SELECT month, file_extension, count(*) AS files,
       min(wait_s) FILTER (WHERE rw >= ceil(0.5 * n)) AS wait_p50_s,
       min(wait_s) FILTER (WHERE rw >= ceil(0.95 * n)) AS wait_p95_s, max(wait_s) AS wait_max_s,
       min(work_s) FILTER (WHERE rk >= ceil(0.5 * n)) AS work_p50_s,
       min(work_s) FILTER (WHERE rk >= ceil(0.95 * n)) AS work_p95_s, max(work_s) AS work_max_s
FROM w GROUP BY 1, 2
