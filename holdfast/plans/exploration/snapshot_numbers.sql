-- The panel's raw numbers, one row per snapshot and column.
-- uses: labelled_panel
SELECT label, feature, x
FROM labelled_panel UNPIVOT INCLUDE NULLS (x FOR feature IN (
    tenure_days, ooc_days, speed, line_speed, contract_dd_cancels, dd_cancel_60_day))
