"""DataFrame-to-DataFrame operators of the daily monitoring job."""
