"""versionist: Spark jobs for customer records that change over time.

The package turns effective-dated customer rows into ordered histories, detects
changed attributes, decodes and enriches records from lookup tables, keeps a
per-customer processing ledger and exports records as Avro messages.

Layout:

* ``sources``   - declared table schemas, readers, the versioned ledger store,
                  CSV lookups and the message sink.
* ``functions`` - column expressions (date parsing, fingerprints, decoding,
                  ledger values, Avro encoding).
* ``operators`` - reusable DataFrame operators (ordered neighbours that stay
                  balanced under hot keys, latest row per key, lookup joins).
* ``plans``     - the jobs, each a function of DataFrames plus a function of
                  ``(spark, tables_dir)`` that reads the tables and runs it.
* ``streaming`` - Structured Streaming versions of change detection, ledger
                  statistics and export.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
