"""Fitted encoders and scalers."""
