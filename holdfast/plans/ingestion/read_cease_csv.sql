-- uses: delivered_fields
SELECT texts[1] AS unique_customer_identifier,
       dates[2] AS cease_placed_date, dates[3] AS cease_completed_date,
       texts[4] AS reason_description, texts[5] AS reason_description_insight
FROM delivered_fields
WHERE kind = 'cease'
  AND (texts[2] IS NULL) = (dates[2] IS NULL)
  AND (texts[3] IS NULL) = (dates[3] IS NULL)
