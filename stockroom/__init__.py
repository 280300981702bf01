"""stockroom: analytics over daily snapshots of a shop's catalogue, on Spark.

Staged daily batches (or stored pages) become bronze snapshots, a silver history
of products, sizes, prices and stock levels, inferred sales, availability
changes and gold revenue rollups, plus the reports a catalogue dashboard needs.
"""

__version__ = "0.1.0"
