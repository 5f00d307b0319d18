"""ML models for segmentation, propensity scoring, forecasting, recommendations and attribution."""
