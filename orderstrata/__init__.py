"""orderstrata: layered (Bronze / Silver / Gold) order ingestion on Spark.

Landing files arrive as rows of text; the package admits or rejects whole
files, quarantines bad rows with a reason, deduplicates, builds daily and
monthly order metrics and grades every layer with data-quality checks, in
batch or as files arrive.  Every step is a DataFrame-to-DataFrame function
so that Catalyst plans, prunes and parallelises the whole chain.
"""

from orderstrata.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
