"""supplylake: a Spark-native supply-chain lakehouse.

Raw extracts land in bronze, are typed and cleansed into silver, and are
aggregated into gold marts and KPIs, all as DataFrame jobs that Catalyst
plans and that scale with the cluster.  Streaming jobs keep shipment and
press-sensor views current with Structured Streaming.
"""

__version__ = "0.1.0"
