-- uses: pooled_predictions, categorical_groups
SELECT pooled_predictions.*, contract_status_risk
FROM pooled_predictions JOIN categorical_groups USING (unique_customer_identifier, datevalue)
