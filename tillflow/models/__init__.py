"""Segmentation, revenue and payment prediction, product recommendation, and evaluation metrics.

Fitting, saving, loading and scoring are separate calls. Every fit first aggregates duplicate training rows into
weighted rows, so the cost per iteration scales with the number of distinct rows rather than the total row count.
"""
