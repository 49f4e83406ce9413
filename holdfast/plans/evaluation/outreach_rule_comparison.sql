-- uses: pooled_predictions, build_master_table
WITH judged AS (
    SELECT model, p.label,
           row_number() OVER (
               PARTITION BY model ORDER BY score DESC, unique_customer_identifier, datevalue
           ) AS place,
           (contract_status_risk = 'approaching_ooc') IS TRUE AS approaching_ooc,
           (calls_3m_loyalty > 0) IS TRUE AS loyalty_call,
           (contract_dd_cancels > 0) IS TRUE AS dd_cancel,
           (round(download_trend_mom, 6) < 0) IS TRUE AS falling_usage
    FROM pooled_predictions p JOIN build_master_table USING (unique_customer_identifier, datevalue)
), flagged AS (
    SELECT *, place <= count(*) FILTER (by_rule) OVER (PARTITION BY rule_name, model) AS by_model
    FROM judged
    UNPIVOT (by_rule FOR rule_name IN (approaching_ooc, loyalty_call, dd_cancel, falling_usage))
)
SELECT rule_name, model, count(*) AS n, count(*) FILTER (by_rule) AS n_flagged,
       n_flagged / n AS coverage,
       count(*) FILTER (by_rule AND label = 1) / nullif(sum(label), 0) AS rule_capture,
       count(*) FILTER (by_model AND label = 1) / nullif(sum(label), 0) AS model_capture,
       if(n_flagged = 0, 1, rule_capture / coverage) AS rule_lift,
       if(n_flagged = 0, 1, model_capture / coverage) AS model_lift,
       count(*) FILTER (label = 1 AND by_rule AND NOT by_model) AS rule_only_churners,
       count(*) FILTER (label = 1 AND by_model AND NOT by_rule) AS model_only_churners
FROM flagged
GROUP BY rule_name, model
