-- uses: tester_verdicts
SELECT ip, flag, n_tests, n_true, n_false,
       least(n_true, n_false) / nullif(n_true + n_false, 0) AS error_rate,
       CASE WHEN n_true + n_false > 0 THEN n_true >= n_false END AS label,
       moved_true / n_tests AS true_share, moved_false / n_tests AS false_share
FROM tester_verdicts
