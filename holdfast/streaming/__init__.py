"""Incrementally updating stored tables from streams of calls, meter readings and ceases."""
