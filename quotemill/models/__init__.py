"""Forecasting, segmentation and anomaly detection models fitted to historical market data."""
