"""Prediction, segmentation, topic and forecasting models trained on ticket data."""
