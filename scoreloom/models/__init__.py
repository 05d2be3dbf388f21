"""Inputs, training, scoring and explanations for the two scoring models."""
