"""callqa: contact-centre call quality analytics on Apache Spark.

The package grades customer conversations at scale with plain DataFrame, SQL and
Structured Streaming operators:

* ``sources``   - declared-schema readers for the call exports and the audio layers,
  recording listings and WAV header parsing, and the table writers.
* ``functions`` - reusable Column expressions: exact half-up rounding, path and text
  helpers, tolerant model-reply parsing, SQL function registration.
* ``operators`` - DataFrame -> DataFrame operators: stitching, reports, reply parsing,
  weighted scoring, judge evaluation, data-quality checks, inference, search.
* ``plans``     - end-to-end jobs that read a folder of tables and run the operators.
* ``streaming`` - incremental, checkpointed versions of the ingestion and scoring jobs.
"""

__version__ = "0.1.0"
