"""Daily open-water monitoring on Spark.

Turns landed weather, forecast and canal-gauge responses and hand-kept water
sample files into one published daily table per site: daily weather with the
hourly rain peak, gauge statistics, trailing rain totals, overlaid samples and
compass labels, plus a JSON document per site.
"""

__version__ = "0.1.0"
