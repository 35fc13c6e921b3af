"""millrace: rating, purchase, page, rental, newsgroup, word-vector, stream and bandit
analytics as Spark DataFrame jobs.

Layout:

- ``sources``    readers for the raw tables and text formats
- ``functions``  Column expressions (years, hours, titles, tokens, vector maths)
- ``operators``  reusable DataFrame operators (cleaning, ranking, splits, top-k)
- ``models``     thin, seeded wrappers over ``pyspark.ml`` plus estimators it lacks
- ``plans``      the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
- ``streaming``  Structured Streaming jobs over the text-line and log streams
"""

__version__ = "0.1.0"
