"""Supervised and unsupervised models trained on the logs."""
