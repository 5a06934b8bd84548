"""Model training, forecasting and scoring, with evaluation on holdout data."""
