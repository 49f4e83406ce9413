-- uses: labelled_panel
SELECT unique_customer_identifier, datevalue,
       line_speed - speed AS speed_gap,
       line_speed / nullif(speed, 0) AS speed_ratio,
       if(speed_ratio IS NULL, NULL, least(greatest((speed - line_speed) / speed, -1), 1))
           AS speed_underperformance,
       coalesce(ooc_days > 0, false)::INTEGER AS is_ooc,
       if(ooc_days IS NULL, NULL, least(greatest(ooc_days, 0), 365)) AS ooc_days_capped,
       coalesce(contract_dd_cancels > 0, false)::INTEGER AS has_dd_cancel,
       tenure_days / 365.25::DOUBLE AS tenure_years,
       -ooc_days / 30.44::DOUBLE AS months_to_ooc
FROM labelled_panel
