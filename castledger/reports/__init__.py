"""Metrics for the dashboard on women in film."""
