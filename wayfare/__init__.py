"""wayfare: DataFrame jobs for travel sign-up data.

The package profiles and cleans sign-up exports, builds category
dictionaries and numeric feature layouts, trains multiclass classifiers with
``pyspark.ml`` to predict a new user's first booking country, evaluates them,
and summarises the web session log, in batch and as Structured Streaming jobs.

Sub-packages:

* ``sources``   - reading, schema binding, ingest validation, versioned tables
* ``functions`` - column expressions (dates, cleaning rules, hashing, vectors)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - end-to-end batch jobs over a folder of Parquet tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.4.0"
