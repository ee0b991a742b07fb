"""Logistic regression model that predicts which order lines will be flagged as late."""
