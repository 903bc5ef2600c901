"""Model training and forecasting. Only small, fixed-size summaries are collected to the driver."""
