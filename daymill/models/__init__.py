"""Models trained on trip data: forecasting, missing-value imputation and station clustering."""
