"""Linear forecasts of revenue at risk from late deliveries."""
