SELECT unique_customer_identifier, date_trunc('month', event_date)::DATE AS call_month,
       count(*) AS call_count,
       sum(if(isfinite(talk_time_seconds), talk_time_seconds, 0)) AS total_talk_sec,
       sum(if(isfinite(hold_time_seconds), hold_time_seconds, 0)) AS total_hold_sec,
       count(*) FILTER (lower(call_type) = 'tech') AS call_tech_count,
       count(*) FILTER (lower(call_type) = 'cs&b') AS call_cs_b_count,
       count(*) FILTER (lower(call_type) = 'loyalty') AS call_loyalty_count,
       count(*) FILTER (lower(call_type) = 'customer finance') AS call_customer_finance_count,
       count(*) FILTER (lower(call_type) = 'fttp') AS call_fttp_count,
       call_count - call_tech_count - call_cs_b_count - call_loyalty_count
           - call_customer_finance_count - call_fttp_count AS call_other_count
FROM calls SEMI JOIN customer_info USING (unique_customer_identifier)
WHERE event_date IS NOT NULL
GROUP BY 1, 2
