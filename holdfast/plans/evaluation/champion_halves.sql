-- The champion's predictions, marked as the earlier or the later half in time.
-- uses: champion_predictions
SELECT *, row_number() OVER (ORDER BY datevalue, unique_customer_identifier)
              <= count(*) OVER () // 2 AS earlier
FROM champion_predictions
