-- The candidate features that no model is given.
SELECT unnest(['months_to_ooc', 'tenure_years', 'ooc_days_capped', 'has_dd_cancel',
               'speed_underperformance']) AS feature
