"""hourcast: a Spark warehouse for repeatedly captured hourly weather forecasts.

Pages and landing files are extracted into a string staging table, cleaned
and gap-filled, resolved against dimensions, appended to a versioned fact
table in which the newest version of each forecast hour is current, and
published as an hourly and a daily mart.  ``hourcast.plans`` holds the jobs,
``hourcast.operators`` the DataFrame operators they are built from.
"""

__version__ = "0.1.0"
