"""Customer lifetime value analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

``functions``  column expressions for dates, money, CSV fields and report cells
``operators``  DataFrame transformations: cleaning, joins, features, segments
``sources``    I/O for files, catalog tables, databases and reports
``models``     boosted trees, model evaluation and explainability, and clustering
``plans``      batch ETL jobs
``streaming``  streaming jobs that consume the purchase feed
``queries``    each job as a function of a SparkSession and a directory of Parquet tables
``cli``        command-line interface for the jobs
``llm``        optional operators that prepare a text corpus for training
"""

__version__ = "0.1.0"
