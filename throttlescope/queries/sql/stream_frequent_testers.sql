-- uses: ip_error_rates
SELECT ip, e.n_tests, e.n_true, e.n_false, error_rate, label, last_test
FROM ip_error_rates AS e JOIN tester_verdicts USING (ip, flag)
WHERE flag = 'either'
