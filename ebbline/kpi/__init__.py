"""Churn, retention, exposure and risk metrics for reports and dashboards."""
