"""Whole jobs: each ``run_*`` function takes a session and a data folder,
runs its pipeline (writing published tables where the job publishes) and
returns the result as a DataFrame."""
