"""tabflow: profiling, cleaning, splitting and classification of a linked clinical dataset on Spark.

The library works on a patient table, a lab-panel table, a biopsy-grade lookup and a treatment
table, linked through three bridge tables, plus the text of a nightly SQL dump.  Every job is
expressed with DataFrame operations so that Catalyst plans the joins, shuffles and aggregates;
Python runs inside tasks only for the neural network's arithmetic.

Packages:

* ``tabflow.sources``    reading and writing tables, CSV copies, the SQL dump, JDBC.
* ``tabflow.functions``  column expressions: number parsing, code validation, recodes, arrays.
* ``tabflow.operators``  DataFrame-to-DataFrame building blocks (joins, audits, statistics, splits).
* ``tabflow.model``      the distributed multilayer-perceptron trainer, metrics and tuning.
* ``tabflow.streaming``  Structured Streaming versions of the panel and dump ingestion jobs.
* ``tabflow.plans``      end-to-end jobs over a folder of source tables, ``job(spark, root)``.
"""

__version__ = "0.1.0"
