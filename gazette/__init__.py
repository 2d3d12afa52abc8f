"""gazette: a Spark-native engine for change-driven weather bulletins.

Feeds of landed HTTP weather responses are parsed and checked, bad records go to a
quarantine table and the run log, accepted rows are upserted by (zone, date) into a
date-partitioned forecast table, each change is published as a JSON event, bursts of
events are debounced, and every burst renders an ordered HTML bulletin from the joined
tables and fans it out to an outbox, one row per member.

Modules:

* ``schemas``     declared table schemas and text limits
* ``sources``     typed loads, the run log, change channels, HTTP landing
* ``functions``   column expressions: HTML escaping, percent-encoding, strict JSON
* ``operators``   DataFrame -> DataFrame steps (constraints, upsert, report, delivery)
* ``plans``       whole jobs over a folder of tables (refresh, bulletin, dispatch)
* ``streaming``   Structured Streaming jobs (stream debounce, listener, stream refresh)
"""

__all__ = ["schemas", "session"]
