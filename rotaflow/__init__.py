"""Workforce analytics for contact centres on Apache Spark."""
