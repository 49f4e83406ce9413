"""Quality, calibration and thresholds of logged scores."""
