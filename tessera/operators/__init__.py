"""Relational, modelling and text operators."""
