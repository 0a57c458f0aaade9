"""The analyses, one module per dataset: each is a function from DataFrames to a DataFrame."""
