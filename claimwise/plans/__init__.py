"""Runnable jobs: each takes a Spark session and the folder of the tables.

``claimwise.plans.jobs`` has one function per report, view, audit, change and
lifecycle job.  Jobs that persist results write them below a fresh run folder
in the session's checkpoint location and return what they wrote, read back.
"""
