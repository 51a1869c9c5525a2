"""DataFrame operators: cleaning, enrichment, profiles, lags, features, models, forecasts."""
