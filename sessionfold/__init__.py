"""sessionfold: turn streams or tables of messy, partial JSON events into clean,
typed rows, one per activity session.

The library is a set of composable ``DataFrame -> DataFrame`` transformations
and ``Column -> Column`` functions built from Spark's own expressions, shared
by batch jobs and Structured Streaming queries:

* ``sessionfold.functions`` - column functions: payload unwrapping and JSON
  repair, JSON value helpers, AES field protection, schema-driven coercion.
* ``sessionfold.sources`` - message readers with a declared schema, the
  destination-schema and protection-rule tables, and the append sink.
* ``sessionfold.operators`` - decoding, keying, skew-safe sessionization,
  latest-non-empty merges, nested protection and schema conformance.
* ``sessionfold.plans`` - the batch jobs and reports built from them.
* ``sessionfold.streaming`` - the same job as a watermarked streaming query.
"""

__version__ = "0.1.0"
