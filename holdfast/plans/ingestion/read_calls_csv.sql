-- uses: delivered_fields
SELECT texts[1] AS unique_customer_identifier, dates[2] AS event_date, texts[3] AS call_type,
       numbers[4] AS talk_time_seconds, numbers[5] AS hold_time_seconds
FROM delivered_fields
WHERE kind = 'calls'
  AND (texts[2] IS NULL) = (dates[2] IS NULL)
  AND (texts[4] IS NULL) = (numbers[4] IS NULL)
  AND (texts[5] IS NULL) = (numbers[5] IS NULL)
