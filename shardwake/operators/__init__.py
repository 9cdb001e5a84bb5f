"""Transformations from DataFrames to DataFrames.

None of them writes to a destination. Those that sample or measure their input to choose a plan run
small jobs when they are called.
"""
