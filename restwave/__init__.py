"""restwave: Spark-native preparation and analysis of physiological event and scanner frame data.

The package turns landed beat and breath files into rates and trailing 30-second
statistics, turns scanner confound files into a keyed, condition-labelled frame
table, and fits linear mixed models of the global signal as Spark aggregations.
Every public job is a function of DataFrames (or of a folder of tables) that
returns a DataFrame, so jobs compose and let Catalyst plan the whole chain.
"""

__version__ = "0.1.0"
