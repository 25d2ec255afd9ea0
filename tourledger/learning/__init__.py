"""Spark ML models trained on data in the store.

Each job saves its model under ``models`` in its output folder and appends its holdout evaluation
metrics to the ``model_quality`` table.
"""
