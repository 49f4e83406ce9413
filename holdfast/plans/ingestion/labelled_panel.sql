-- uses: labelled_snapshots
SELECT * EXCLUDE (at_risk)
FROM labelled_snapshots
WHERE at_risk
QUALIFY 1 = row_number() OVER (
    PARTITION BY unique_customer_identifier, datevalue
    ORDER BY contract_status DESC NULLS LAST, contract_dd_cancels DESC NULLS LAST,
             dd_cancel_60_day DESC NULLS LAST, ooc_days DESC NULLS LAST,
             technology DESC NULLS LAST, speed DESC NULLS LAST, line_speed DESC NULLS LAST,
             sales_channel DESC NULLS LAST, crm_package_name DESC NULLS LAST,
             tenure_days DESC NULLS LAST)
