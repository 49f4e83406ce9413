"""`pyspark.ml` stages for preprocessing, classification, calibration and model explanation."""
