"""Models and table operators, each a function from DataFrames to a DataFrame."""
