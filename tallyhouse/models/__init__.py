"""Models for conversion prediction, churn prediction, reward redemption and conversion forecasting."""
