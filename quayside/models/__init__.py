"""Estimation methods: sketches, sampling, forecasting and machine learning models."""
