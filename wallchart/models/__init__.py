"""Rating, forecasting and screening models trained on the match log."""
