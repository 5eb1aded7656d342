"""DataFrame operators: point-in-time features, profiles, daily measures, label maturity, models, frames."""
