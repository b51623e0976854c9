"""Fitting, scoring and saving binary classifiers."""
