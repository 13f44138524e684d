"""pitwall: a Spark-native batch and streaming analytics library for motor-racing data.

Raw feeds (circuits, races, constructors, drivers, results, qualifying and
lap times) move through three layers:

* raw: external tables over the landed files, typed by declared schemas;
* processed: cleaned Parquet tables with lineage columns, optionally partitioned;
* presentation: denormalised reporting marts and leaderboards.

Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst
prunes columns, pushes filters into the scans and plans the shuffles.
"""

__all__ = ["layers", "session"]
