"""fleetlens: trip analytics on Spark.

Profiles and cleans trip feeds, builds zone-by-hour demand panels with weather
and calendar features, forecasts next-day demand, estimates travel distance and
time between zones, prices trips, allocates vehicles, chooses base locations,
runs what-if sweeps and checks the quality of every resulting table.  Every
step is a DataFrame transformation that Spark plans and runs at scale.
"""

from fleetlens.settings import Settings

__all__ = ["Settings"]
