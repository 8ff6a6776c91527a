"""meritgrid: electricity dispatch analytics on Spark DataFrames.

The library turns raw hourly meter readings, plant output, a generator
property sheet and hydro profiles into monthly model inputs per country,
dispatches generation at least cost (with and without cross-border trade)
for many carbon-price scenarios, reports cost, emissions and energy balance,
and compares the modelled generation with history.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects.
"""

__version__ = "0.1.0"
