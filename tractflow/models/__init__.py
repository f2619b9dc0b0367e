"""Regression estimators, preprocessing, tuning and evaluation on Spark ML."""
