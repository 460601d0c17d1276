"""General DataFrame operators. Column names are parameters, and null and NaN both count as missing.

An operator that learns something, such as fences, ranges or centres, runs its passes when called and
returns a small immutable model. Applying the model is a plain column expression.
"""
