"""Reading and writing: contract schemas, CSV, versioned snapshots, quarantine, audit."""
