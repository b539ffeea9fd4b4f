-- uses: located_tests, attach_isp
SELECT ip, date_test, local_date_test,
       located_tests.* EXCLUDE (test_id, ip, date_test, local_date_test, timezone,
                                up, down, either, up_loss, down_loss),
       attach_isp.* EXCLUDE (test_id, allocated)
FROM located_tests JOIN attach_isp USING (test_id)
