"""dropscope: explain why a business metric moved between two periods, on Spark.

The package compares a baseline period with a current one across segments of a
fact table, ranks the steepest falls, drills into the worst segment and says
whether the fall is widespread or concentrated. Around that analysis it offers
the table work a data team needs: strict CSV loading, repeatable Parquet
refreshes, period labelling, seeded what-if shocks, data checks, approximate
profiling and streaming versions of the headline numbers.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame operations, so Catalyst plans, prunes and pushes down as usual.
"""

__version__ = "0.1.0"
