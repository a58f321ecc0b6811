"""Revenue series, baselines, ARIMA models and the jobs that train and evaluate them."""
