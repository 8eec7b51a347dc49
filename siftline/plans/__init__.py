"""Business logic and jobs for each dataset.

Functions named ``run_...`` are job entry points: they read their input, write their outputs under the given
directory, and return the main result. All other functions are DataFrame transformations.
"""
