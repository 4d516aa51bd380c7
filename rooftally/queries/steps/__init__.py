"""Individual job steps exposed as standalone queries.

Use these to debug a snapshot, cleaned table or shortlist: each runs a single step on the full
input and shows the input values alongside the output.
"""
