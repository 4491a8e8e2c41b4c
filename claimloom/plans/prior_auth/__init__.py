"""Predict whether an insurer will require prior authorization for an order."""
