"""Machine learning models: news themes, peer groups, volume forecasts and loss risk."""
