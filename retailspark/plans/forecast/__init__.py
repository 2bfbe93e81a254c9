"""Daily revenue and cost forecasting: baseline, features, residual models."""
