"""DataFrame operators for the statistics, models and reports used by the jobs."""
