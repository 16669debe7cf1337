"""DataFrame operators of the review pipeline; each maps DataFrames to a DataFrame."""
