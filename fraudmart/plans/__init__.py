"""Whole jobs built from the operators: the month as one batch, the nightly
load, and the warehouse tables they read and write."""
