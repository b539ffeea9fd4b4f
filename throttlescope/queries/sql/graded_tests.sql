-- The history, with each test's grade and what it contributes to each rate.
-- uses: graded_old_and_new_tests
SELECT * EXCLUDE (file_name, line_no),
       upshaper::INT AS up,
       downshaper::INT AS down,
       sign(upshaper::INT + downshaper::INT) AS either,
       1 - upshapingrate / nullif(upcapacity::DOUBLE, 0) AS up_loss,
       1 - downshapingrate / nullif(downcapacity::DOUBLE, 0) AS down_loss
FROM graded_old_and_new_tests
WHERE test_id IS NOT NULL
