"""Business logic for each dataset: plans that transform raw DataFrames into prepared ones.

Plans are independent of storage paths and are shared by batch jobs, streams and queries.
"""
