"""Fleet telemetry, LLM spend and data governance jobs for Apache Spark.

The package is layered, with each layer building on the previous ones:

- ``functions``: column expressions.
- ``sources``: explicit schemas, readers and writers.
- ``operators``: DataFrame transformations.
- ``plans`` and ``streaming``: end-to-end jobs, called as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
