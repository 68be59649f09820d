"""pulsegrid: wearable-sensor study analytics as Spark DataFrame operators.

The package turns raw wrist-device exports (beat-to-beat intervals, heart
rate, stress, steps, accelerometer zero crossings) into deduplicated sample
tables, daily per-participant metrics, minute-level sleep/wake/non-wear
states and data-quality summaries.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can prune, push down and plan the work on any cluster size.

Subpackages:

* ``sources``   -- reading the export tree and stored tables, writing stages
* ``functions`` -- reusable column expressions (lenient numbers, zones, time)
* ``operators`` -- dedup, cleaning, daily metrics, sleep, quality, sketches
* ``plans``     -- whole jobs that chain operators and write their outputs
* ``streaming`` -- incremental and streaming variants with checkpoints
"""

__version__ = "0.1.0"
