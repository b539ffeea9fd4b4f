-- uses: tester_verdicts
WITH counts AS (
    SELECT flag,
           count(*) FILTER (moved_true > moved_false) AS true_ips,
           count(*) FILTER (moved_true < moved_false) AS false_ips,
           coalesce(sum(moved_true) FILTER (moved_true > moved_false), 0)::BIGINT AS tp,
           coalesce(sum(moved_false) FILTER (moved_true > moved_false), 0)::BIGINT AS fn,
           coalesce(sum(moved_true) FILTER (moved_true < moved_false), 0)::BIGINT AS fp,
           coalesce(sum(moved_false) FILTER (moved_true < moved_false), 0)::BIGINT AS tn,
           nullif(sum(n_true + n_false), 0) AS total
    FROM (VALUES ('up'), ('down'), ('either')) AS flags(flag) LEFT JOIN tester_verdicts USING (flag)
    GROUP BY flag
)
SELECT * EXCLUDE (total), tp / total AS tp_rate, fn / total AS fn_rate, fp / total AS fp_rate,
       tn / total AS tn_rate, (fn - fp) / total AS correction
FROM counts
