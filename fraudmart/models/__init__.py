"""Fraud scoring: three supervised classifiers trained on the shop's labels, and one unsupervised anomaly score."""
