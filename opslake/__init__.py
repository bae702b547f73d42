"""opslake: a Spark-native Bronze/Silver/Gold pipeline for operational incident records.

Raw incident exports and landed CSV batch files are typed against a declared
contract, tagged against a rule set, split into valid rows and quarantine,
upserted by key into versioned Parquet snapshots, enriched with lifecycle
columns (Silver) and summarised into daily Gold tables.  Every layer is gated
by invariants before it is published, and every job run is audited.

Subpackages:

* ``functions``  - column expressions: rule conditions, lifecycle columns,
  strict cell typing, batch-id checks.
* ``sources``    - contract schemas, CSV reading, versioned snapshot datasets,
  quarantine and run-audit tables.
* ``operators``  - DataFrame -> DataFrame building blocks: tagging, splitting,
  keyed upsert, Gold aggregates, gate reports, history rebuild.
* ``plans``      - end-to-end jobs and the named queries over a table folder.
* ``streaming``  - file-stream ingestion of a landing folder.
"""

__version__ = "0.1.0"
