"""Spark jobs for a house-price regression service: data preparation, model fitting and
evaluation, registry rules, request scoring, and log and request-metric analytics."""
