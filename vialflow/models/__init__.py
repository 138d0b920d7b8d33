"""Prediction and clustering models trained on booking data.

The regression models aggregate their examples by feature combination before fitting. This takes one
pass over the bookings, and the solver then iterates over a table that barely grows with the input.
"""
