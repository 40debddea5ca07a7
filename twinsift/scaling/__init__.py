"""Joins, window functions and checkpoints that stay balanced under key skew."""
