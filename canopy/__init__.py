"""canopy: vehicle CAN-bus telemetry on Apache Spark.

Binary 20-byte CAN frames are decoded into typed sensor readings, summarised
per one-minute window, aligned into wide rows, encoded back into frames for
replay, and reported on -- all as DataFrame expressions that run the same in
batch and in Structured Streaming.

Layout:

* ``canopy.signals``    -- the frame layout and the signal list everything is generated from
* ``canopy.functions``  -- column expressions (byte fields, exact rounding, time helpers)
* ``canopy.operators``  -- DataFrame -> DataFrame operators (decode, validate, encode, align, summarise, report)
* ``canopy.sources``    -- reading tables and writing sinks
* ``canopy.streaming``  -- the continuously running jobs
* ``canopy.plans``      -- whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
