"""Models trained on the order history. Inputs are the same as in ``cartlake.analytics``."""
