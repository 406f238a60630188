"""Prediction, segmentation and anomaly detection models fitted on aggregated event history."""
