-- uses: feature_diagnostics_report
SELECT feature, partner, abs_corr FROM feature_diagnostics_report WHERE is_dropped
