-- uses: labelled_panel, read_cease_csv
WITH ceases AS (
    SELECT unique_customer_identifier,
           min(cease_placed_date) AS earliest, max(cease_placed_date) AS latest
    FROM (FROM cease UNION ALL FROM read_cease_csv)
    SEMI JOIN customer_info USING (unique_customer_identifier)
    GROUP BY ALL
), cutoff AS (
    SELECT date_trunc('month', max(latest) - 90) - INTERVAL 1 MONTH FROM ceases
), compared AS (
    SELECT unique_customer_identifier, datevalue, label, is_clean,
           coalesce(earliest <= datevalue, false) AS gone,
           coalesce(earliest - datevalue <= 90, false)::INTEGER AS label_now,
           coalesce(datevalue <= (FROM cutoff), false) AS clean_now
    FROM labelled_panel LEFT JOIN ceases USING (unique_customer_identifier)
)
SELECT unique_customer_identifier, datevalue, if(gone, 'deleted', 'updated') AS merge_action,
       label AS old_label, if(gone, NULL, label_now) AS new_label,
       is_clean AS old_is_clean, if(gone, NULL, clean_now) AS new_is_clean
FROM compared
WHERE gone OR label <> label_now OR is_clean <> clean_now
