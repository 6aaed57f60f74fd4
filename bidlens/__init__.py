"""Click prediction on ad-impression logs, built on Spark DataFrames and Spark ML.

The package cleans raw real-time-bidding impressions, fits the statistics that
cleaning needs, encodes features, trains and evaluates click models, and scores
new request messages, in batch and as a stream.

Layout:

* ``bidlens.functions``  column expressions (carrier names, hour of day, tokens, ...)
* ``bidlens.operators``  DataFrame -> DataFrame steps (cleaning, profiling, metrics, models)
* ``bidlens.sources``    readers and writers (tables, JSON Lines payloads, CSV)
* ``bidlens.plans``      end-to-end jobs, each a function of ``(spark, data_dir)``
* ``bidlens.streaming``  Structured Streaming versions of the long-running jobs
"""

__version__ = "0.1.0"
