-- uses: labelled_panel
WITH numbered AS (
    SELECT datevalue, count(*) AS n, sum(label)::BIGINT AS churners,
           row_number() OVER (ORDER BY datevalue) - 1 AS i
    FROM labelled_panel WHERE is_clean GROUP BY datevalue
)
SELECT test.datevalue AS test_month,
       min(train.datevalue) AS train_start, max(train.datevalue) AS train_end,
       sum(train.n)::BIGINT AS n_train,
       test.n AS n_test, test.churners AS n_churners, test.churners / test.n AS churn_rate
FROM numbered AS test JOIN numbered AS train ON train.i BETWEEN test.i - 15 AND test.i - 4
WHERE test.i >= 15 AND test.churners > 0
GROUP BY ALL
