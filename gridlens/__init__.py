"""gridlens: Spark-native analytics for 15-minute household electricity readings.

The package turns raw interval readings into clean tables, calendar fields,
daily statistics, 24-hour load profiles and behavioural load signatures, and
trains, evaluates, saves and applies Spark ML classifiers that tell which
households own solar panels, an electric vehicle or a heat pump.

Every function is a lazy DataFrame transformation or an MLlib job, so the
same code serves a laptop and a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "catalog"]
