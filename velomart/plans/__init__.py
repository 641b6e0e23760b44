"""Bike-share plans: silver cleaners, staging views, marts, reports and jobs.

Each module holds pure ``DataFrame -> DataFrame`` functions and, at the end,
``run_*`` functions that read the landed tables under one folder, apply the
plan, write what the job writes and return the resulting DataFrame.
"""
