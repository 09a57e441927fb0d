"""Spark ML models trained on registry data, and their input features."""
