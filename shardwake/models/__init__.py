"""Forecasting models for reader capacity planning."""
