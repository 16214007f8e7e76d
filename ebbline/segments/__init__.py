"""Unsupervised client segmentation and anomaly detection. Neither uses the churn label."""
