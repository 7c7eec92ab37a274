"""tessera: DataFrame-in, DataFrame-out analytics on Spark.

Loading, profiling, cleaning and encoding tables; time-of-day load profiles;
repeatable samples and splits; regression and classification models with their
evaluation; clustering and dimensionality reduction. Every operator is a plain
function over ``pyspark.sql.DataFrame`` so it composes with ``DataFrame.transform``
and leaves planning to Catalyst.
"""

__version__ = "0.1.0"
