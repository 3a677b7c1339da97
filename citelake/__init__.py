"""citelake: a Spark lakehouse for traffic-citation data.

Batches of people (CSV), vehicle (XML) and speeding-ticket (JSON) files are
loaded into raw bronze tables, cleaned and priced into silver tables, and
aggregated into gold tables that answer which officer issued the most
tickets, which months were busiest and which vehicle owners were charged the
most, along with trend, data-quality and streaming jobs over the same data.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
